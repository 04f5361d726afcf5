SELECT DISTINCT * FROM (SELECT * REPLACE (${readable_instant} AS ingested_at) FROM processed_observations)
WHERE ingested_at IS NOT NULL

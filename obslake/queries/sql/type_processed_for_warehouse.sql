SELECT * REPLACE (${readable_instant} AS ingested_at) FROM processed_observations

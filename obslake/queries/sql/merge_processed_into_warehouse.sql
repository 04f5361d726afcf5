WITH target AS (
  SELECT * REPLACE (ingested_at::TIMESTAMP AS ingested_at) FROM weather_observations
), winners AS (
  SELECT * FROM (SELECT * REPLACE (${readable_instant} AS ingested_at) FROM processed_observations)
  WHERE ingested_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ingested_at, latitude, longitude ORDER BY ${newest_first}) = 1
)
SELECT *, 'kept' AS action FROM target ANTI JOIN winners USING (ingested_at, latitude, longitude)
UNION ALL
SELECT *, 'replaced' FROM winners SEMI JOIN target USING (ingested_at, latitude, longitude)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN target USING (ingested_at, latitude, longitude)

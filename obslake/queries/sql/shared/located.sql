(
  SELECT DISTINCT * REPLACE (ingested_at::TIMESTAMP AS ingested_at),
         ingested_at::DATE AS obs_date,
         date_trunc('hour', ingested_at::TIMESTAMP) AS hour_start
  FROM weather_observations
  WHERE ingested_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)

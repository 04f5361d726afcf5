WITH moments AS (
  SELECT * FROM ${located}
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, ingested_at ORDER BY ${newest_first}) = 1
), requests AS (
  SELECT DISTINCT * REPLACE (requested_at::TIMESTAMP AS requested_at) FROM dashboard_requests
)
SELECT request_id, ingested_at, temperature_c, wind_speed_kmh, humidity_pct,
       (epoch_us(requested_at) - epoch_us(ingested_at)) // 1000000 AS age_seconds
FROM requests AS a ASOF LEFT JOIN moments AS b
  ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.requested_at >= b.ingested_at

WITH requests AS (
  SELECT DISTINCT * REPLACE (requested_at::TIMESTAMP AS requested_at) FROM dashboard_requests
), ages AS (
  SELECT requested_at, (epoch_us(requested_at) - epoch_us(ingested_at)) // 1000000 AS age_seconds
  FROM requests AS a ASOF LEFT JOIN ${located} AS b
    ON a.latitude = b.latitude AND a.longitude = b.longitude AND a.requested_at >= b.ingested_at
)
SELECT requested_at::DATE AS request_date, count(*) AS requests,
       count(*) FILTER (age_seconds <= 7200) AS fresh, count(*) FILTER (age_seconds > 7200) AS stale,
       count(*) - count(age_seconds) AS no_data, max(age_seconds) AS max_age_seconds
FROM ages
GROUP BY ALL

WITH stamped AS (
  SELECT landed_at::TIMESTAMP AS landed_at, instant, date_trunc('hour', instant) AS hour_start
  FROM (SELECT landed_at, ${readable_instant} AS instant FROM ${landed_objects})
  WHERE instant IS NOT NULL
)
SELECT hour_start, count(*) AS records,
       count(*) FILTER (landed_at > hour_start + to_minutes(if(minute(instant) < 15, 15, 75))) AS late_records,
       max(floor((epoch_us(landed_at) - epoch_us(instant)) / 1000000))::BIGINT AS max_lag_seconds
FROM stamped
GROUP BY hour_start

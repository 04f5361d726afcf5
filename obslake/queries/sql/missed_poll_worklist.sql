WITH polls AS ${polls},
schedule AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM polls
), missed AS (
  SELECT target_id, hour_start, count(poll_id) AS polls
  FROM poll_targets CROSS JOIN schedule LEFT JOIN polls USING (target_id, hour_start)
  WHERE enabled
  GROUP BY ALL
  HAVING count(*) FILTER (NOT failed) = 0
), runs AS (
  SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY target_id ORDER BY hour_start)) AS run FROM missed
)
SELECT target_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS missed_hours, sum(polls)::BIGINT AS failed_polls
FROM runs
GROUP BY target_id, run

WITH polls AS (
  SELECT * FROM ${polls} JOIN poll_targets USING (target_id) WHERE base_url IS NOT NULL
), bad_hours AS (
  SELECT base_url, hour_start,
         hour_start - to_hours(row_number() OVER (PARTITION BY base_url ORDER BY hour_start)) AS run
  FROM polls
  GROUP BY base_url, hour_start
  HAVING avg(failed::INTEGER) > 0.5
)
SELECT base_url, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       count(*) AS polls, count(*) FILTER (failed) AS failures,
       count(DISTINCT target_id) FILTER (failed) AS targets_hit
FROM polls JOIN bad_hours USING (base_url, hour_start)
GROUP BY base_url, run

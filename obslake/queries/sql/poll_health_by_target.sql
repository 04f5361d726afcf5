WITH numbered AS (
  SELECT *, count(*) FILTER (NOT failed) OVER (PARTITION BY target_id ORDER BY polled_at, poll_id) AS successes
  FROM ${polls}
), streaked AS (
  SELECT *, count(*) FILTER (failed) OVER (PARTITION BY target_id, successes) AS streak FROM numbered
)
SELECT target_id,
       count(poll_id) AS polls,
       count(*) FILTER (failed) AS failures,
       coalesce(max(streak), 0) AS longest_failure_streak,
       list_sort(list(elapsed_ms) FILTER (elapsed_ms IS NOT NULL))[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms,
       max(polled_at::TIMESTAMP) FILTER (NOT failed) AS last_success_at
FROM poll_targets LEFT JOIN streaked USING (target_id)
GROUP BY target_id

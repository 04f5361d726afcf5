SELECT coalesce(base_url, 'unknown') AS endpoint, hour_start - to_hours(back) AS window_start,
       count(*) AS polls, count(*) FILTER (failed) AS failures, count(*) FILTER (failed) / count(*) AS failure_rate
FROM ${polls} LEFT JOIN poll_targets USING (target_id), range(3) AS windows(back)
GROUP BY ALL

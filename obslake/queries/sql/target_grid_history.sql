WITH moves AS (
  SELECT target_id, polled_at::TIMESTAMP AS polled_at, poll_id, latitude, longitude,
         [latitude, longitude] IS DISTINCT FROM
           lag([latitude, longitude]) OVER (PARTITION BY target_id ORDER BY polled_at, poll_id) AS moved
  FROM ${decoded_polls}
  WHERE status BETWEEN 200 AND 299 AND latitude IS NOT NULL AND longitude IS NOT NULL
), versions AS (
  SELECT *, count(*) FILTER (moved) OVER (PARTITION BY target_id ORDER BY polled_at, poll_id) AS version FROM moves
)
SELECT target_id, version::INTEGER AS version, latitude, longitude, min(polled_at) AS valid_from,
       lead(min(polled_at)) OVER (PARTITION BY target_id ORDER BY version) AS valid_to, count(*) AS polls
FROM versions
GROUP BY target_id, version, latitude, longitude

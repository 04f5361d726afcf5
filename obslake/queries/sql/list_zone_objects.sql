WITH files AS (
  SELECT regexp_replace(object_key, '/?[^/]*$', '') AS folder, strlen(body) AS size, landed_at FROM raw_objects
)
SELECT folder, split_part(folder, '/', 1) AS zone, count(*) AS objects, count(*) FILTER (size = 0) AS empty_objects,
       sum(size)::BIGINT AS total_bytes, max(size) AS largest_bytes, max(landed_at)::TIMESTAMP AS last_landed_at
FROM files
GROUP BY folder

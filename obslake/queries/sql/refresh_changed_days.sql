WITH gains AS (
  SELECT 1 + (landed_at > TIMESTAMPTZ '2026-01-13 00:15:00+00')::INTEGER
           + (landed_at > TIMESTAMPTZ '2026-01-13 01:15:00+00')::INTEGER AS run,
         year, month, day, count(*) AS new_objects, count(reason) AS rejected,
         max(ingested_at) FILTER (reason IS NULL) AS newest
  FROM ${landed_objects}
  WHERE year <> ''
  GROUP BY ALL
)
SELECT run, year, month, day, new_objects, (sum(new_objects - rejected) OVER so_far)::BIGINT AS processed_rows,
       (sum(rejected) OVER so_far)::BIGINT AS quarantined, max(newest) OVER so_far AS newest_ingested_at
FROM gains
WINDOW so_far AS (PARTITION BY year, month, day ORDER BY run)

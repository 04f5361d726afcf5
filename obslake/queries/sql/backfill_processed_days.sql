WITH rebuilt AS (
  SELECT ${six_columns}, year, month, day FROM ${flat_raw}
  WHERE year = '2026' AND month = '01' AND day IN ('06', '07', '08')
), stored AS (
  SELECT ${six_columns}, date_text[1:4] AS year, date_text[6:7] AS month, date_text[9:10] AS day
  FROM (SELECT *, nullif(regexp_extract(ingested_at, '^\d{4}-\d\d-\d\d'), '') AS date_text FROM processed_observations)
)
SELECT * FROM stored ANTI JOIN rebuilt USING (year, month, day)
UNION ALL
SELECT * FROM rebuilt

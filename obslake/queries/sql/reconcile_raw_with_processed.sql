WITH in_raw AS (
  SELECT ${six_columns}, count(*) AS raw_copies FROM ${flat_raw} GROUP BY ALL
), in_processed AS (
  SELECT ${six_columns}, count(*) AS processed_copies FROM processed_observations GROUP BY ALL
)
SELECT coalesce(a.ingested_at, b.ingested_at, '')[1:10] AS day_text,
       coalesce(sum(raw_copies), 0)::BIGINT AS raw_rows,
       coalesce(sum(processed_copies), 0)::BIGINT AS processed_rows,
       count(*) FILTER (processed_copies IS NULL) AS only_raw,
       count(*) FILTER (raw_copies IS NULL) AS only_processed,
       count(raw_copies + processed_copies) AS in_both,
       sum(greatest(processed_copies - raw_copies, 0))::BIGINT AS surplus_copies
FROM in_raw AS a FULL JOIN in_processed AS b
  ON a.ingested_at IS NOT DISTINCT FROM b.ingested_at AND a.latitude IS NOT DISTINCT FROM b.latitude
 AND a.longitude IS NOT DISTINCT FROM b.longitude AND a.temperature_c IS NOT DISTINCT FROM b.temperature_c
 AND a.wind_speed_kmh IS NOT DISTINCT FROM b.wind_speed_kmh AND a.humidity_pct IS NOT DISTINCT FROM b.humidity_pct
GROUP BY ALL

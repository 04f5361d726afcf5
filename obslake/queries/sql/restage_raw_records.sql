WITH timed AS (
  SELECT ingested_at AS original_text, ${readable_instant} AS instant FROM raw_records
)
SELECT original_text,
       replace(strftime(instant, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS ingested_at,
       strftime(instant, '%Y') AS year, strftime(instant, '%m') AS month, strftime(instant, '%d') AS day,
       strftime(instant, 'staging/year=%Y/month=%m/day=%d/') || ingested_at || '.json' AS object_key
FROM timed
WHERE instant IS NOT NULL

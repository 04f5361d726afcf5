WITH judged AS (
  SELECT *, CASE WHEN elapsed_ms > 10000 THEN 'timeout'
                 WHEN failed THEN 'http_error'
                 WHEN payload IS NULL THEN 'bad_body'
                 ELSE 'landed' END AS outcome
  FROM ${decoded_polls}
)
SELECT poll_id, outcome,
       CASE WHEN outcome = 'landed' THEN ingested_at END AS ingested_at,
       CASE WHEN outcome = 'landed'
            THEN strftime(polled_at::TIMESTAMP, 'raw/year=%Y/month=%m/day=%d/') || ingested_at || '.json'
       END AS object_key
FROM judged

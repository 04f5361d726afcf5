(
  -- Each poll with its body as text, as JSON and as numbers, and the stamp it would land with.
  SELECT *,
         replace(strftime(polled_at::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS ingested_at,
         ${payload_numbers}
  FROM (SELECT *, ${strict_json} AS payload FROM (SELECT *, try(decode(body)) AS text FROM ${polls}))
)

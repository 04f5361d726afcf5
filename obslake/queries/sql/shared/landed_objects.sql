(
  -- raw_objects, parsed, flattened and judged. year, month and day are '' outside the dated raw zone.
  SELECT *,
         CASE WHEN json_type(doc, '$.ingested_at') = 'VARCHAR' THEN doc ->> '$.ingested_at' END AS ingested_at,
         ${payload_numbers},
         CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
              WHEN json_type(doc, '$.payload') IS NULL THEN 'missing_payload'
              WHEN json_type(doc, '$.payload') <> 'OBJECT' THEN 'bad_payload'
              WHEN json_type(doc, '$.ingested_at') IS DISTINCT FROM 'VARCHAR' THEN 'missing_ingested_at'
              WHEN json_type(doc, '$.payload.current') <> 'OBJECT' THEN 'bad_current' END AS reason,
         unnest(regexp_extract(object_key, '^raw/year=(\d{4})/month=(\d\d)/day=(\d\d)/', ['year', 'month', 'day']))
  FROM (SELECT *, doc -> '$.payload' AS payload
        FROM (SELECT object_key, landed_at, body, ${strict_json} AS doc
              FROM (SELECT *, body AS text FROM raw_objects)))
)

WITH objects AS (
  SELECT object_key, ingested_at, payload AS original,
         CASE WHEN json_type(payload) = 'VARCHAR' THEN payload ->> '$' END AS text
  FROM ${landed_objects}
), decoded AS (
  SELECT *, ${strict_json} AS inner_document FROM objects
), repaired AS (
  SELECT *, CASE WHEN json_type(inner_document) = 'OBJECT' THEN inner_document ELSE original END AS payload
  FROM decoded
)
SELECT object_key,
       concat_ws(',', CASE WHEN repaired.ingested_at IS NULL THEN 'time' END,
                      CASE WHEN json_type(inner_document) = 'OBJECT' THEN 'payload' END,
                      CASE WHEN json_type(payload, '$.current') <> 'OBJECT' THEN 'current' END) AS repairs,
       coalesce(ingested_at, regexp_replace(split_part(object_key, '/', -1), '\.json$', '')) AS ingested_at,
       ${payload_numbers}
FROM repaired
WHERE json_type(payload) = 'OBJECT' AND repairs <> ''

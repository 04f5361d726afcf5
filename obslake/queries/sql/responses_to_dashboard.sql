WITH landed AS (
  SELECT * FROM ${decoded_polls} WHERE NOT failed AND payload IS NOT NULL
), processed AS (
  SELECT ${six_columns} FROM landed
  WHERE json_type(payload) = 'OBJECT' AND coalesce(json_type(payload, '$.current'), 'OBJECT') = 'OBJECT'
)
SELECT *, (SELECT count(*) FROM landed) AS landed_records, (SELECT count(*) FROM processed) AS processed_rows
FROM processed
ORDER BY ${newest_first}
LIMIT 1

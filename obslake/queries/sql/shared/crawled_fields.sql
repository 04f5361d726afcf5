(
  WITH typed AS (
    SELECT field_path,
           CASE WHEN bool_and(kind = 'NULL') THEN 'string'
                WHEN bool_and(kind IN ('NULL', 'OBJECT')) THEN 'struct'
                WHEN bool_and(kind IN ('NULL', 'ARRAY')) THEN 'array'
                WHEN bool_and(kind IN ('NULL', 'BOOLEAN')) THEN 'boolean'
                WHEN bool_and(kind = 'NULL' OR kind LIKE '%BIGINT' AND try_cast(value AS BIGINT) IS NOT NULL)
                THEN 'bigint'
                WHEN bool_and(kind IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM ${json_members}
    WHERE is_crawled
    GROUP BY field_path
  )
  SELECT * FROM typed AS field
  WHERE NOT EXISTS (SELECT 1 FROM typed AS above
                    WHERE above.data_type <> 'struct' AND starts_with(field.field_path, above.field_path || '.'))
)

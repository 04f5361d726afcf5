SELECT field_path,
       CASE WHEN listed.data_type IS NULL THEN 'added'
            WHEN found.data_type IS NULL THEN 'missing'
            WHEN listed.data_type = found.data_type THEN 'unchanged'
            ELSE 'changed' END AS change,
       listed.data_type AS old_type,
       coalesce(found.data_type, listed.data_type) AS new_type
FROM ${crawled_fields} AS found
FULL JOIN (SELECT DISTINCT * FROM catalog_fields WHERE table_name = 'raw') AS listed USING (field_path)

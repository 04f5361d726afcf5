SELECT field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(DISTINCT object_key) AS objects,
       min(landed_at)::DATE AS first_day,
       max(landed_at)::DATE AS last_day
FROM ${json_members}
GROUP BY ALL

SELECT field_path, false AS is_partition, data_type FROM ${crawled_fields}
UNION ALL
SELECT unnest(['year', 'month', 'day']), true, 'string'

SELECT 'raw' AS table_name, 'demo_weather_lake' AS database_name, 'json' AS file_format,
       'year,month,day' AS partition_columns, count(*) AS row_count, count(ingested_at) AS timed_rows
FROM raw_records
UNION ALL
SELECT 'processed', 'demo_weather_lake', 'parquet', '', count(*), count(ingested_at) FROM processed_observations

SELECT year, month, day, count(*) AS files, sum(strlen(body))::BIGINT AS total_bytes
FROM ${landed_objects}
WHERE year <> ''
GROUP BY ALL

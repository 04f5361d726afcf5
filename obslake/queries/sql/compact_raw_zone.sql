SELECT year, month, day, count(*) AS objects,
       count(DISTINCT body) FILTER (json_type(doc) = 'OBJECT') AS packed,
       count(*) FILTER (json_type(doc) = 'OBJECT') - packed AS duplicates,
       count(*) FILTER (reason = 'malformed_json') AS unreadable
FROM ${landed_objects}
WHERE year <> ''
GROUP BY year, month, day

SELECT date_trunc('hour', landed_at::TIMESTAMP) + to_minutes(if(minute(landed_at) < 15, 15, 75)) AS run_at,
       year, month, day, count(*) AS new_objects
FROM ${landed_objects}
WHERE year <> ''
GROUP BY ALL

SELECT latitude, longitude,
       lag(ingested_at) OVER in_order AS last_before,
       ingested_at AS first_after,
       date_diff('hour', lag(hour_start) OVER in_order, hour_start) - 1 AS missing_hours
FROM ${located}
WINDOW in_order AS (PARTITION BY latitude, longitude ORDER BY ingested_at)
QUALIFY missing_hours > 0

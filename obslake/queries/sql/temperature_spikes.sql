WITH readings AS (
  SELECT latitude, longitude, ingested_at, max(temperature_c) AS temperature_c FROM ${temperature_readings} GROUP BY ALL
)
SELECT *, lag(temperature_c) OVER in_order AS previous_c, lead(temperature_c) OVER in_order AS next_c
FROM readings
WINDOW in_order AS (PARTITION BY latitude, longitude ORDER BY ingested_at)
QUALIFY lag(ingested_at) OVER in_order >= ingested_at - INTERVAL 3 HOUR
    AND lead(ingested_at) OVER in_order <= ingested_at + INTERVAL 3 HOUR
    AND (temperature_c - previous_c > 9.95 AND temperature_c - next_c > 9.95
         OR previous_c - temperature_c > 9.95 AND next_c - temperature_c > 9.95)

WITH hourly AS ${hourly_temperatures},
gaps AS (
  SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_order) AS hours,
         lead(temperature_c) OVER in_order AS next_c
  FROM hourly
  WINDOW in_order AS (PARTITION BY latitude, longitude ORDER BY hour_start)
  QUALIFY hours BETWEEN 2 AND 7
)
SELECT *, false AS is_filled FROM hourly
UNION ALL
SELECT latitude, longitude, hour_start + to_hours(step), 0,
       (temperature_c * (hours - step) + next_c * step) / hours, true
FROM (SELECT *, unnest(range(1, hours)) AS step FROM gaps)

WITH readings AS (
  SELECT *, 'warmest' AS category, temperature_c AS reading, -temperature_c AS mildness FROM ${temperature_readings}
  UNION ALL
  SELECT *, 'coldest', temperature_c, temperature_c FROM ${temperature_readings}
  UNION ALL
  SELECT *, 'windiest', wind_speed_kmh, -wind_speed_kmh FROM ${located} WHERE wind_speed_kmh BETWEEN 0 AND 400
), peaks AS (
  SELECT * FROM readings
  QUALIFY row_number() OVER (PARTITION BY obs_date, category, latitude, longitude ORDER BY mildness, ingested_at) = 1
)
SELECT obs_date, category,
       (row_number() OVER (PARTITION BY obs_date, category ORDER BY mildness, latitude, longitude))::INTEGER AS place,
       latitude, longitude, reading, ingested_at AS reached_at
FROM peaks
QUALIFY place <= 5

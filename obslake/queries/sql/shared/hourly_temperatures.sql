(
  SELECT latitude, longitude, hour_start, count(*) AS readings, avg(temperature_c) AS temperature_c
  FROM ${temperature_readings}
  GROUP BY ALL
)

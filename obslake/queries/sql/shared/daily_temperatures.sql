(
  SELECT latitude, longitude, obs_date,
         avg(temperature_c) AS mean_c, min(temperature_c) AS min_c, max(temperature_c) AS max_c
  FROM ${temperature_readings}
  WHERE ${on_globe}
  GROUP BY ALL
)

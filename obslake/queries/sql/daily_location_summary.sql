SELECT latitude, longitude, obs_date, count(*) AS observations, count(DISTINCT hour_start)::INTEGER AS hours_covered,
       min(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS min_temperature_c,
       max(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS max_temperature_c,
       avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS mean_temperature_c,
       max(wind_speed_kmh) FILTER (wind_speed_kmh BETWEEN 0 AND 400) AS max_wind_kmh,
       avg(humidity_pct) FILTER (humidity_pct BETWEEN 0 AND 100) AS mean_humidity_pct
FROM ${located}
GROUP BY ALL

SELECT latitude, longitude, hour_start, count(*) AS observations,
       avg(temperature_c) FILTER (temperature_c BETWEEN -90 AND 60) AS mean_temperature_c,
       max(wind_speed_kmh) FILTER (wind_speed_kmh BETWEEN 0 AND 400) AS max_wind_kmh,
       avg(humidity_pct) FILTER (humidity_pct BETWEEN 0 AND 100) AS mean_humidity_pct
FROM ${located}
GROUP BY ALL

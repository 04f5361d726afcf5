-- cluster_location_climates without the cluster.
SELECT latitude, longitude, avg(temperature_c) AS mean_temperature_c, avg(wind_speed_kmh) AS mean_wind_kmh,
       avg(humidity_pct) AS mean_humidity_pct
FROM ${temperature_readings}
WHERE wind_speed_kmh BETWEEN 0 AND 400 AND humidity_pct BETWEEN 0 AND 100
GROUP BY ALL
HAVING count(*) >= 24

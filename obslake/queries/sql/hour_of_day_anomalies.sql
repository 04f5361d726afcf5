SELECT latitude, longitude, hour_start, temperature_c, avg(temperature_c) OVER same_hour AS normal_c,
       (temperature_c - normal_c) / stddev_samp(temperature_c) OVER same_hour AS z_score
FROM ${hourly_temperatures}
WINDOW same_hour AS (PARTITION BY latitude, longitude, hour(hour_start))
QUALIFY count(*) OVER same_hour >= 10 AND stddev_samp(temperature_c) OVER same_hour >= 0.01 AND abs(z_score) > 3

SELECT DISTINCT ON (latitude, longitude, ingested_at) latitude, longitude, ingested_at,
       count(*) OVER last_day AS readings,
       min(temperature_c) OVER last_day AS min_c,
       max(temperature_c) OVER last_day AS max_c,
       avg(temperature_c) OVER last_day AS mean_c
FROM ${temperature_readings}
WINDOW last_day AS (PARTITION BY latitude, longitude ORDER BY epoch_us(ingested_at)
                    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)

WITH readings AS (
  SELECT * FROM ${located}
  WHERE temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL AND humidity_pct IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude, ingested_at ORDER BY ${newest_first}) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY ingested_at)
            - row_number() OVER (PARTITION BY latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct
                                 ORDER BY ingested_at) AS run
  FROM readings
)
SELECT latitude, longitude, min(ingested_at) AS started_at, max(ingested_at) AS ended_at, count(*) AS readings,
       temperature_c, wind_speed_kmh, humidity_pct
FROM runs
GROUP BY latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct, run
HAVING count(*) >= 3 AND max(ingested_at) >= min(ingested_at) + INTERVAL 6 HOUR

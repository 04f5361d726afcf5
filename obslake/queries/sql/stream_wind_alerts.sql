WITH strong AS (
  SELECT *, ingested_at > INTERVAL 90 MINUTE
                          + lag(ingested_at) OVER (PARTITION BY latitude, longitude ORDER BY ingested_at) AS after_lull
  FROM ${located}
  WHERE wind_speed_kmh BETWEEN 50 AND 400
), spells AS (
  SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY latitude, longitude ORDER BY ingested_at) AS spell
  FROM strong
)
SELECT latitude, longitude, min(ingested_at) AS started_at, max(ingested_at) AS ended_at,
       count(DISTINCT ingested_at) AS readings, max(wind_speed_kmh) AS peak_kmh
FROM spells
GROUP BY latitude, longitude, spell

-- The readings that score_unusual_observations scores, with the number of their season.
SELECT month(ingested_at) % 12 // 3 AS season, ${six_columns}
FROM ${temperature_readings}
WHERE wind_speed_kmh BETWEEN 0 AND 400 AND humidity_pct BETWEEN 0 AND 100

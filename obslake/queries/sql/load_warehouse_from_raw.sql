SELECT instant AS ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct
FROM (SELECT *, ${readable_instant} AS instant FROM ${landed_objects})
WHERE reason IS NULL AND instant IS NOT NULL

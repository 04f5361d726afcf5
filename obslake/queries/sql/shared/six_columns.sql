ingested_at, latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct

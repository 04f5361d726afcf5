-- impute_missing_humidity without its estimates.
SELECT ${six_columns}, (humidity_pct BETWEEN 0 AND 100) IS NOT TRUE AS is_imputed
FROM ${temperature_readings}
WHERE wind_speed_kmh BETWEEN 0 AND 400

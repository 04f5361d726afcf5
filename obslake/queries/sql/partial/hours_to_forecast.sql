-- forecast_next_hour_temperature without its prediction.
WITH hourly AS ${hourly_temperatures}
SELECT latitude, longitude, a.hour_start, b.temperature_c AS previous_c, a.temperature_c AS actual_c
FROM hourly AS a JOIN hourly AS b USING (latitude, longitude)
WHERE b.hour_start = a.hour_start - INTERVAL 1 HOUR AND a.hour_start >= '2026-01-01'

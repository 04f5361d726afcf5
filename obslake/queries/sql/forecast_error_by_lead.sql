WITH bodies AS (
  SELECT DISTINCT ON (body) object_key, latitude, longitude, temperature_c,
         date_trunc('hour', try_strptime(payload ->> '$.current.time', '%Y-%m-%dT%H:%M')) AS issued
  FROM ${landed_objects}
  WHERE (payload ->> '$.current_units.temperature_2m') = '°C'
    AND regexp_full_match(payload ->> '$.current.time', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
), observed AS (
  SELECT latitude, longitude, issued AS hour_start, avg(temperature_c) AS observed_c
  FROM bodies
  WHERE temperature_c BETWEEN -90 AND 60
  GROUP BY ALL
), forecasts AS (
  SELECT latitude, longitude, forecast_c, date_trunc('hour', valid_at) AS hour_start,
         date_diff('hour', issued, date_trunc('hour', valid_at))::INTEGER AS lead_hours
  FROM ${forecast_steps} JOIN bodies USING (object_key, latitude, longitude)
)
SELECT lead_hours, count(*) AS pairs, avg(forecast_c - observed_c) AS bias_c, avg(abs(forecast_c - observed_c)) AS mae_c
FROM forecasts JOIN observed USING (latitude, longitude, hour_start)
WHERE lead_hours >= 1 AND forecast_c BETWEEN -90 AND 60
GROUP BY lead_hours

-- The values whose ranks approx_metric_quantiles estimates.
SELECT ingested_at::DATE AS obs_date, metric, list_sort(list(value)) AS sorted_values
FROM (UNPIVOT weather_observations ON temperature_c, wind_speed_kmh, humidity_pct INTO NAME metric VALUE value)
WHERE ingested_at IS NOT NULL
  AND CASE metric WHEN 'temperature_c' THEN value BETWEEN -90 AND 60
                  WHEN 'wind_speed_kmh' THEN value BETWEEN 0 AND 400
                  ELSE value BETWEEN 0 AND 100 END
GROUP BY ALL

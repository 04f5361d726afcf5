(
  WITH steps AS (
    SELECT object_key, latitude, longitude, payload -> '$.hourly.time[*]' AS times,
           payload -> '$.hourly.temperature_2m[*]' AS temperatures,
           unnest(range(json_array_length(payload, '$.hourly.time')::BIGINT))::INTEGER AS step
    FROM ${landed_objects}
    WHERE json_type(payload, '$.hourly.time') = 'ARRAY'
  )
  SELECT object_key, step, latitude, longitude,
         CASE WHEN regexp_full_match(times[step + 1] ->> '$', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
              THEN try_strptime(times[step + 1] ->> '$', '%Y-%m-%dT%H:%M') END AS valid_at,
         CASE WHEN json_type(temperatures[step + 1]) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN temperatures[step + 1]::DOUBLE END AS forecast_c
  FROM steps
)

WITH declared AS (
  SELECT object_key, temperature_c AS temperature, wind_speed_kmh AS wind,
         CASE WHEN json_type(payload, '$.current_units.temperature_2m') = 'VARCHAR'
              THEN payload ->> '$.current_units.temperature_2m' ELSE '°C' END AS temperature_unit,
         CASE WHEN json_type(payload, '$.current_units.wind_speed_10m') = 'VARCHAR'
              THEN payload ->> '$.current_units.wind_speed_10m' ELSE 'km/h' END AS wind_unit
  FROM ${landed_objects}
  WHERE json_type(payload, '$.current') = 'OBJECT'
)
SELECT object_key, temperature_unit, wind_unit,
       CASE temperature_unit WHEN '°C' THEN temperature WHEN '°F' THEN (temperature - 32) / 1.8 END AS temperature_c,
       wind * CASE wind_unit WHEN 'km/h' THEN 1 WHEN 'm/s' THEN 3.6 WHEN 'mph' THEN 1.609344 END AS wind_speed_kmh
FROM declared

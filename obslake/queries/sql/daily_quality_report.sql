WITH conflicts AS (
  SELECT obs_date FROM ${located} GROUP BY obs_date, ingested_at, latitude, longitude HAVING count(*) > 1
), days AS (
  SELECT ingested_at::DATE AS obs_date,
         count(*) AS total_rows,
         count(*) - count(DISTINCT (${six_columns})) AS repeated_rows,
         count(*) FILTER (${on_globe} IS NOT TRUE) AS bad_coordinates,
         count(*) - count(temperature_c) AS null_temperature,
         count(*) - count(wind_speed_kmh) AS null_wind,
         count(*) - count(humidity_pct) AS null_humidity,
         count(*) FILTER (temperature_c NOT BETWEEN -90 AND 60) AS bad_temperature,
         count(*) FILTER (wind_speed_kmh NOT BETWEEN 0 AND 400) AS bad_wind,
         count(*) FILTER (humidity_pct NOT BETWEEN 0 AND 100) AS bad_humidity
  FROM weather_observations
  GROUP BY ALL
)
SELECT obs_date, total_rows, repeated_rows,
       (SELECT count(*) FROM conflicts WHERE conflicts.obs_date = days.obs_date) AS conflicting_keys,
       * EXCLUDE (obs_date, total_rows, repeated_rows)
FROM days

-- The days that predict_next_day_frost learns from or predicts.
WITH days AS (
  SELECT latitude, longitude, obs_date, min(temperature_c) < 0 AS had_frost FROM ${temperature_readings} GROUP BY ALL
)
SELECT a.* FROM days AS a JOIN days AS b USING (latitude, longitude) WHERE b.obs_date = a.obs_date - 1

-- Simple regressions only: take the cosine out of sine and temperature, and regress what remains of them.
WITH points AS (
  SELECT latitude, longitude, temperature_c AS t,
         cos(2 * pi() * epoch(ingested_at::TIME) / 86400) AS c, sin(2 * pi() * epoch(ingested_at::TIME) / 86400) AS s
  FROM ${temperature_readings}
  QUALIFY count(DISTINCT hour(ingested_at)) OVER (PARTITION BY latitude, longitude) >= 12
), remainders AS (
  SELECT *, s - c * regr_slope(s, c) OVER place AS s_rest, t - c * regr_slope(t, c) OVER place AS t_rest
  FROM points
  WINDOW place AS (PARTITION BY latitude, longitude)
), with_sine AS (
  SELECT *, regr_slope(t_rest, s_rest) OVER (PARTITION BY latitude, longitude) AS sin_c FROM remainders
), with_cosine AS (
  SELECT *, regr_slope(t - sin_c * s, c) OVER (PARTITION BY latitude, longitude) AS cos_c FROM with_sine
)
SELECT latitude, longitude, count(*) AS readings, avg(t - cos_c * c - sin_c * s) AS level_c,
       min(cos_c) AS cos_c, min(sin_c) AS sin_c, stddev_pop(t - fit.cos_c * c - fit.sin_c * s) AS rmse_c
FROM with_cosine AS fit
GROUP BY latitude, longitude

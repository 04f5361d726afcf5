WITH daily AS ${daily_temperatures},
grid AS (
  SELECT i / 4 AS latitude, j / 4 AS longitude FROM range(-360, 361) AS parallels(i), range(-720, 720) AS meridians(j)
), places AS (
  -- 50 km are less than half a degree of latitude, so only these parallels can be in reach.
  SELECT *, floor(latitude * 4) / 4 + unnest(range(-2, 4)) / 4 AS grid_lat
  FROM (SELECT DISTINCT latitude, longitude FROM daily)
), reach AS (
  SELECT a.*, b.longitude AS grid_lon, ${distance_a_to_b} AS km
  FROM places AS a JOIN grid AS b ON b.latitude = a.grid_lat
  WHERE km <= 50
)
SELECT grid_lat, grid_lon, obs_date, count(*) AS locations,
       sum(mean_c / greatest(km, 1) ** 2) / sum(1 / greatest(km, 1) ** 2) AS temperature_c
FROM reach JOIN daily USING (latitude, longitude)
GROUP BY ALL

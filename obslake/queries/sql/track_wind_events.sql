WITH RECURSIVE points AS (
  SELECT hour_start, latitude, longitude, max(wind_speed_kmh) AS peak_kmh,
         row_number() OVER (ORDER BY hour_start, latitude, longitude) AS id
  FROM ${located}
  WHERE ${on_globe} AND wind_speed_kmh BETWEEN 50 AND 400
  GROUP BY hour_start, latitude, longitude
), links AS MATERIALIZED (
  SELECT a.id, b.id AS other
  FROM (SELECT *, hour_start + to_hours(unnest([-1, 0, 1])) AS near_hour FROM points) AS a
  JOIN points AS b ON b.hour_start = a.near_hour
  WHERE ${distance_a_to_b} <= 50
), reached AS (
  -- Only a point without an earlier neighbour can be the earliest of its event.
  SELECT id AS origin, id FROM links GROUP BY id HAVING min(other) = id
  UNION
  SELECT origin, other FROM reached JOIN links USING (id)
), members AS (
  SELECT id, min(origin) AS leader FROM reached GROUP BY id
)
SELECT b.hour_start AS first_hour, b.latitude, b.longitude, max(a.hour_start) AS last_hour, count(*) AS points,
       count(DISTINCT (a.latitude, a.longitude)) AS locations, max(a.peak_kmh) AS peak_kmh
FROM members JOIN points AS a USING (id) JOIN points AS b ON b.id = leader
GROUP BY b.hour_start, b.latitude, b.longitude

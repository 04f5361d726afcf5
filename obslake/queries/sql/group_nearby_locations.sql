WITH RECURSIVE places AS (
  SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS id
  FROM (SELECT DISTINCT latitude, longitude FROM weather_observations WHERE ${on_globe})
), links AS MATERIALIZED (
  SELECT a.id, b.id AS other FROM places AS a, places AS b WHERE ${distance_a_to_b} <= 25
), reached AS (
  -- Only a place without a smaller neighbour can be the smallest of its group.
  SELECT id AS origin, id FROM links GROUP BY id HAVING min(other) = id
  UNION
  SELECT origin, other FROM reached JOIN links USING (id)
), members AS (
  SELECT id, min(origin) AS leader FROM reached GROUP BY id
)
SELECT a.latitude, a.longitude, b.latitude AS group_latitude, b.longitude AS group_longitude,
       count(*) OVER (PARTITION BY leader) AS group_size
FROM members JOIN places AS a USING (id) JOIN places AS b ON b.id = leader

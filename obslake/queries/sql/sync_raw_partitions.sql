WITH keyed AS (
  SELECT unnest(regexp_extract(object_key, '^([^/]+)/year=(\d+)/month=(\d+)/day=(\d+)/',
                               ['table_name', 'year', 'month', 'day']))
  FROM raw_objects
), found AS (
  SELECT table_name, year, month, day, count(*) AS objects FROM keyed WHERE table_name <> '' GROUP BY ALL
)
SELECT table_name, year, month, day,
       CASE WHEN is_listed IS NULL THEN 'new' WHEN objects IS NULL THEN 'vanished' ELSE 'known' END AS state,
       coalesce(objects, 0) AS objects
FROM found FULL JOIN (SELECT DISTINCT *, true AS is_listed FROM catalog_partitions) USING (table_name, year, month, day)

WITH delivered AS (
  SELECT unnest([1, 2, 3]) AS delivery, ${six_columns} FROM processed_observations
  UNION ALL
  SELECT unnest([2, 3]), ${six_columns} FROM ${flat_raw}
)
SELECT delivery, 'overall' AS scope, ${six_columns}
FROM delivered
QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY ${newest_first}) = 1
UNION ALL
SELECT delivery, 'location', ${six_columns}
FROM delivered
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery, latitude, longitude ORDER BY ${newest_first}) = 1

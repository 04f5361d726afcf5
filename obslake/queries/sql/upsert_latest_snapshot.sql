WITH candidates AS (
  SELECT ${six_columns}, true AS is_stored FROM processed_observations
  UNION ALL
  SELECT ${six_columns}, false FROM ${flat_raw}
)
SELECT ${six_columns},
       CASE WHEN is_stored THEN 'kept'
            WHEN bool_or(is_stored) OVER (PARTITION BY latitude, longitude) THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY ${newest_first}, is_stored DESC) = 1

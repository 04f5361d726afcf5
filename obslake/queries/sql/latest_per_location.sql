SELECT ${six_columns} FROM processed_observations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY ${newest_first}) = 1

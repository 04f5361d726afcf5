SELECT ${six_columns} FROM processed_observations
UNION ALL
SELECT ${six_columns} FROM ${flat_raw}

SELECT ${six_columns} FROM processed_observations ORDER BY ${newest_first} LIMIT 1

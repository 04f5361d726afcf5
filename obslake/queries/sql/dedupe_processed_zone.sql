SELECT ${six_columns}, count(*) AS copies FROM processed_observations GROUP BY ALL

SELECT (row_number() OVER (ORDER BY ${newest_first}))::INTEGER AS recency_rank, ${six_columns}
FROM (SELECT DISTINCT * FROM processed_observations)
QUALIFY recency_rank <= 100

-- What approx_distinct_locations estimates.
SELECT period, count(*) AS observations, count(DISTINCT (latitude, longitude)) AS locations
FROM (SELECT *, unnest([strftime(ingested_at, '%Y-%m-%d'), strftime(ingested_at, '%Y-%m'), 'all']) AS period
      FROM weather_observations)
WHERE ingested_at IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY period

SELECT ${six_columns}, if(ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00', 'archive', 'warehouse') AS stored_in
FROM weather_observations
UNION ALL
SELECT ${six_columns}, 'archive' FROM observation_archive

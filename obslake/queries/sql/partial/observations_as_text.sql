-- export_observation_documents without the document, whose spelling is open.
SELECT * REPLACE (replace(strftime(ingested_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS ingested_at)
FROM weather_observations

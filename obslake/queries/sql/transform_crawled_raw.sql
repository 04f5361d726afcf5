SELECT ${six_columns} FROM ${landed_objects} WHERE year <> '' AND reason IS DISTINCT FROM 'malformed_json'
UNION ALL
-- JSON has no number for NaN or infinity.
SELECT ingested_at, if(isfinite(latitude), latitude, NULL), if(isfinite(longitude), longitude, NULL),
       if(isfinite(temperature_c), temperature_c, NULL), if(isfinite(wind_speed_kmh), wind_speed_kmh, NULL),
       humidity_pct
FROM ${flat_raw}

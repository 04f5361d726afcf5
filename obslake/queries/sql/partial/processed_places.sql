-- The rows that approx_busiest_locations counts.
SELECT latitude, longitude FROM processed_observations WHERE latitude IS NOT NULL AND longitude IS NOT NULL

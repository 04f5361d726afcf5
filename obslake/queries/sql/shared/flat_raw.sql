(
  SELECT ingested_at, payload.latitude, payload.longitude,
         payload.current.temperature_2m AS temperature_c,
         payload.current.wind_speed_10m AS wind_speed_kmh,
         payload.current.relative_humidity_2m::DOUBLE AS humidity_pct,
         source, year, month, day
  FROM raw_records
)

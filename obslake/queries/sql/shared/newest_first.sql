ingested_at DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
temperature_c DESC NULLS LAST, wind_speed_kmh DESC NULLS LAST, humidity_pct DESC NULLS LAST

SELECT latitude, longitude, max(ingested_at) AS last_seen_at,
       max(ingested_at) FILTER (temperature_c IS NOT NULL AND wind_speed_kmh IS NOT NULL AND humidity_pct IS NOT NULL)
         AS last_complete_at,
       (epoch_us(max(max(ingested_at)) OVER ()) - epoch_us(max(ingested_at))) // 1000000 AS age_seconds,
       age_seconds > 7200 AS is_stale
FROM ${located}
GROUP BY latitude, longitude

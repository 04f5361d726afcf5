WITH conditions AS (
  SELECT * FROM ${located}
  WHERE ${on_globe}
  QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY ${newest_first}) = 1
), cards AS (
  SELECT target_id, b.*, ${distance_a_to_b} AS distance_km
  FROM (SELECT * FROM poll_targets WHERE ${on_globe}) AS a, conditions AS b
  WHERE distance_km <= 25
  QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY distance_km, b.latitude, b.longitude) = 1
)
SELECT target_id, cards.latitude, cards.longitude, distance_km, ingested_at, temperature_c, wind_speed_kmh, humidity_pct
FROM poll_targets LEFT JOIN cards USING (target_id)

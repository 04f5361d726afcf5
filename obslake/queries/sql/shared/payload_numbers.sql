-- The five numbers of an observation, from the JSON column "payload".
CASE WHEN json_type(payload, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (payload ->> '$.latitude')::DOUBLE END AS latitude,
CASE WHEN json_type(payload, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (payload ->> '$.longitude')::DOUBLE END AS longitude,
CASE WHEN json_type(payload, '$.current.temperature_2m') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (payload ->> '$.current.temperature_2m')::DOUBLE END AS temperature_c,
CASE WHEN json_type(payload, '$.current.wind_speed_10m') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (payload ->> '$.current.wind_speed_10m')::DOUBLE END AS wind_speed_kmh,
CASE WHEN json_type(payload, '$.current.relative_humidity_2m') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN (payload ->> '$.current.relative_humidity_2m')::DOUBLE END AS humidity_pct

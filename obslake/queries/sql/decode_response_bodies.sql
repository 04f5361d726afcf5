SELECT poll_id,
       CASE WHEN payload IS NULL THEN 'invalid'
            WHEN json_type(payload) = 'VARCHAR' THEN 'string'
            WHEN json_type(payload) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(payload)) END AS json_kind,
       latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct,
       CASE WHEN json_type(payload, '$.reason') = 'VARCHAR' THEN payload ->> '$.reason' END AS error_reason
FROM ${decoded_polls}

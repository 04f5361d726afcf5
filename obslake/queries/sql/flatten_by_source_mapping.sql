WITH records AS (
  SELECT object_key, ingested_at, payload,
         CASE WHEN json_type(doc, '$.source') = 'VARCHAR' THEN doc ->> '$.source' END AS source,
         [latitude, longitude, temperature_c, wind_speed_kmh, humidity_pct] AS main_numbers,
         list_transform(
           json_extract(payload, ['$.station.position[1]', '$.station.position[0]',
                                  '$.air.temp_c', '$.wind.kmh', '$.air.rh_pct']),
           lambda value: CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END
         ) AS alt_numbers
  FROM ${landed_objects}
  WHERE json_type(payload) = 'OBJECT'
)
SELECT object_key, source, ingested_at, numbers[1] AS latitude, numbers[2] AS longitude,
       numbers[3] AS temperature_c, numbers[4] AS wind_speed_kmh, numbers[5] AS humidity_pct
FROM (SELECT *, CASE WHEN source = 'feed-alt' THEN alt_numbers ELSE main_numbers END AS numbers FROM records)

SELECT ingested_at, latitude, longitude, filed_under, instant::DATE AS belongs_to,
       CASE WHEN instant::TIME >= TIME '23:59:59' AND filed_under = (instant::DATE + 1)::VARCHAR
            THEN 'midnight' ELSE 'other' END AS cause
FROM (SELECT *, ${readable_instant} AS instant, year || '-' || month || '-' || day AS filed_under FROM ${flat_raw})
WHERE filed_under <> instant::DATE::VARCHAR

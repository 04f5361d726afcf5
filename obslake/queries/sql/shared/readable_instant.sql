-- The text column ingested_at as a UTC timestamp, or null.
CASE WHEN regexp_full_match(
            ingested_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
      AND ingested_at NOT LIKE '0000%'
     THEN try_cast(ingested_at AS TIMESTAMPTZ)::TIMESTAMP END

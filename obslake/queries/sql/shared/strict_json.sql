-- The column "text" as JSON if it is strict. DuckDB alone would also take NaN, Infinity and trailing commas.
CASE WHEN json_valid(text)
      AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
     THEN text END::JSON

(
  -- Every member of every landed JSON object, to any depth through objects.
  WITH RECURSIVE members AS (
    SELECT object_key, landed_at, reason IS NULL AND year <> '' AS is_crawled, []::VARCHAR[] AS names, doc AS value
    FROM ${landed_objects}
    UNION ALL
    SELECT object_key, landed_at, is_crawled, list_append(names, name),
           value -> ('/' || replace(replace(name, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS name FROM members WHERE json_type(value) = 'OBJECT')
  )
  SELECT *, array_to_string(names, '.') AS field_path, coalesce(json_type(value), 'NULL') AS kind
  FROM members
  WHERE len(names) > 0
)

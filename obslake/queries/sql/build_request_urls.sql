WITH cleaned AS (
  SELECT *, list_filter(variables, lambda name, i: name <> '' AND list_position(variables, name) = i) AS wanted
  FROM poll_targets
), judged AS (
  SELECT *, CASE WHEN coalesce(base_url, '') = '' THEN 'no_url'
                 WHEN ${on_globe} IS NOT TRUE THEN 'bad_coordinates'
                 WHEN coalesce(len(wanted), 0) = 0 THEN 'no_variables' END AS problem
  FROM cleaned
)
SELECT target_id,
       CASE WHEN problem IS NULL THEN
         base_url || '?latitude=' || latitude::VARCHAR::DECIMAL(38, 30)::DECIMAL(7, 4)
                  || '&longitude=' || longitude::VARCHAR::DECIMAL(38, 30)::DECIMAL(7, 4)
                  || '&current=' || array_to_string(wanted, ',') END AS url,
       problem
FROM judged

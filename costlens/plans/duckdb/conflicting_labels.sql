WITH r AS (
  SELECT project_id, gross,
    len(list_distinct(list_transform(list_filter(labels, lambda l: l.key IN ('env', 'environment')), lambda l: COALESCE(l.value, chr(0))))) AS env_values,
    len(list_distinct(list_transform(list_filter(labels, lambda l: l.key IN ('cost_center', 'cc')), lambda l: COALESCE(l.value, chr(0))))) AS cc_values
  FROM {{_resource}} AS x
),
d AS (
  SELECT project_id, 'environment' AS dimension, gross FROM r WHERE env_values >= 2
  UNION ALL
  SELECT project_id, 'cost_center' AS dimension, gross FROM r WHERE cc_values >= 2
)
SELECT project_id, dimension, COUNT(*) AS line_items, CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS gross_cost
FROM d
GROUP BY project_id, dimension

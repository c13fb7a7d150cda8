WITH r AS (
  SELECT project_id, gross, environment,
    list_filter(project.labels, lambda l: l.key = 'environment')[1].value AS project_env
  FROM {{_resource}} AS x
  WHERE project IS NOT NULL
)
SELECT project_id,
  COUNT(*) AS line_items,
  COUNT(*) FILTER (WHERE project_env IS NULL OR project_env <> environment) AS mismatched_items,
  CAST(ROUND(COALESCE(SUM(gross) FILTER (WHERE project_env IS NULL OR project_env <> environment), 0), 4) AS DOUBLE) AS mismatched_gross
FROM r
GROUP BY project_id

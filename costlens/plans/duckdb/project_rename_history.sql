WITH n AS (
  SELECT project_id, project_name, MIN(usage_date) AS first_date, MAX(usage_date) AS last_date, COUNT(*) AS line_items
  FROM {{_resource}} AS r
  WHERE project_id IS NOT NULL AND project_name IS NOT NULL
  GROUP BY project_id, project_name
)
SELECT * FROM n
WHERE project_id IN (SELECT project_id FROM n GROUP BY project_id HAVING COUNT(*) >= 2)

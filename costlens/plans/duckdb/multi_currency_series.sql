WITH c AS (
  SELECT project_id, service_description, currency, MIN(usage_date) AS first_date, MAX(usage_date) AS last_date,
    COUNT(*) AS line_items, CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS gross_cost
  FROM {{_resource}} AS r
  WHERE currency IS NOT NULL
  GROUP BY project_id, service_description, currency
)
SELECT c.* FROM c
JOIN (SELECT project_id, service_description FROM c GROUP BY ALL HAVING COUNT(*) >= 2) AS m
  ON m.project_id IS NOT DISTINCT FROM c.project_id AND m.service_description IS NOT DISTINCT FROM c.service_description

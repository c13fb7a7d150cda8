-- Daily cost per project and service allocated from the first matching resource label.
WITH items AS (
  SELECT
    CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
    project.id AS project_id,
    project.name AS project_name,
    service.description AS service_description,
    COALESCE(list_filter(labels, lambda l: l.key IN ('env', 'environment'))[1].value, 'unallocated') AS environment,
    COALESCE(list_filter(labels, lambda l: l.key IN ('cost_center', 'cc'))[1].value, 'unallocated') AS cost_center,
    COALESCE(list_filter(labels, lambda l: l.key = 'managed_by')[1].value, 'manual') AS managed_by,
    CAST(cost AS DECIMAL(28, 6)) AS gross,
    COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 6)))), 0) AS credits
  FROM billing_export
  WHERE starts_with(source_table, 'billing_export_resource_v1_')
)
SELECT
  usage_date, project_id, project_name, service_description, environment, cost_center, managed_by,
  CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS gross_cost,
  CAST(ROUND(SUM(credits), 4) AS DOUBLE) AS total_credits,
  CAST(ROUND(SUM(gross) + SUM(credits), 4) AS DOUBLE) AS net_cost
FROM items
GROUP BY usage_date, project_id, project_name, service_description, environment, cost_center, managed_by

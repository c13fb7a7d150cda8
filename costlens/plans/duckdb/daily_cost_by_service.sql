-- Daily gross cost, credits and net cost per day, service, project and currency.
WITH items AS (
  SELECT
    CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
    service.description AS service_description,
    project.id AS project_id,
    project.name AS project_name,
    currency,
    CAST(cost AS DECIMAL(28, 6)) AS gross,
    COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 6)))), 0) AS credits
  FROM billing_export
  WHERE starts_with(source_table, 'billing_export_resource_v1_')
)
SELECT
  usage_date, service_description, project_id, project_name, currency,
  CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS total_gross_cost,
  CAST(ROUND(SUM(credits), 4) AS DOUBLE) AS total_credits,
  CAST(ROUND(SUM(gross) + SUM(credits), 4) AS DOUBLE) AS net_cost
FROM items
GROUP BY usage_date, service_description, project_id, project_name, currency

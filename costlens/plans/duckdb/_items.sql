-- Every billing row with its UTC dates, flattened keys, exact measures and
-- allocated label dimensions.
SELECT
  b.*,
  CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
  CAST(date_trunc('month', CAST(timezone('UTC', usage_start_time) AS DATE)) AS DATE) AS month,
  CAST(date_trunc('week', CAST(timezone('UTC', usage_start_time) AS DATE)) AS DATE) AS week,
  service.id AS service_id,
  service.description AS service_description,
  sku.id AS sku_id,
  sku.description AS sku_description,
  project.id AS project_id,
  project.name AS project_name,
  CAST(cost AS DECIMAL(28, 6)) AS gross,
  COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 6)))), 0) AS item_credits,
  COALESCE(list_filter(labels, lambda l: l.key IN ('env', 'environment'))[1].value, 'unallocated') AS environment,
  COALESCE(list_filter(labels, lambda l: l.key IN ('cost_center', 'cc'))[1].value, 'unallocated') AS cost_center,
  COALESCE(list_filter(labels, lambda l: l.key = 'managed_by')[1].value, 'manual') AS managed_by,
  starts_with(source_table, 'billing_export_resource_v1_') AS is_resource
FROM billing_export AS b

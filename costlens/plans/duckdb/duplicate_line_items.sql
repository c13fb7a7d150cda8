SELECT billing_account_id, source_table, project.id AS project_id, sku.id AS sku_id, usage_start_time, cost, export_time,
  copies
FROM (
  SELECT b.*, COUNT(*) OVER (PARTITION BY billing_account_id, service, sku, usage_start_time, usage_end_time, project, labels,
    cost, currency, usage, credits, export_time, cost_type, source_table) AS copies,
    row_number() OVER (PARTITION BY billing_account_id, service, sku, usage_start_time, usage_end_time, project, labels,
    cost, currency, usage, credits, export_time, cost_type, source_table) AS k
  FROM billing_export AS b
) AS x
WHERE copies >= 2 AND k = 1

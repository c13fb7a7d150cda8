SELECT source_table, billing_account_id,
  COUNT(*) AS line_items,
  MIN(usage_date) AS first_usage_date,
  MAX(usage_date) AS last_usage_date,
  MAX(export_time) AS last_export_time,
  COUNT(*) FILTER (WHERE export_time > usage_end_time + INTERVAL 24 HOUR) AS late_items
FROM {{_items}} AS i
GROUP BY source_table, billing_account_id

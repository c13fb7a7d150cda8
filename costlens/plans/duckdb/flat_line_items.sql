SELECT usage_date, service_id, service_description, sku_id, sku_description, project_id, project_name, currency,
  cost AS gross_cost, CAST(item_credits AS DOUBLE) AS total_credits
FROM {{_resource}} AS r

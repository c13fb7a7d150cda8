-- Every subtotal of the monthly bill, level by level.
WITH items AS (SELECT * FROM {{_items}} WHERE is_resource)
SELECT month, currency, level, account AS billing_account_id, project AS project_id, service AS service_description, sku_name AS sku_description,
  CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS gross_cost,
  CAST(ROUND(SUM(item_credits), 4) AS DOUBLE) AS total_credits,
  CAST(ROUND(SUM(gross) + SUM(item_credits), 4) AS DOUBLE) AS net_cost
FROM (
  SELECT month, currency, CAST(l.level AS INT) AS level, gross, item_credits,
    CASE WHEN l.level >= 1 THEN billing_account_id END AS account,
    CASE WHEN l.level >= 2 THEN project_id END AS project,
    CASE WHEN l.level >= 3 THEN service_description END AS service,
    CASE WHEN l.level >= 4 THEN sku_description END AS sku_name
  FROM items CROSS JOIN (SELECT unnest([0, 1, 2, 3, 4]) AS level) AS l
)
GROUP BY ALL

SELECT billing_account_id, month, currency,
  COUNT(DISTINCT project_id) AS projects,
  CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS gross_cost,
  CAST(ROUND(SUM(item_credits), 4) AS DOUBLE) AS total_credits,
  CAST(ROUND(SUM(gross) + SUM(item_credits), 4) AS DOUBLE) AS net_cost
FROM {{_resource}} AS r
GROUP BY billing_account_id, month, currency

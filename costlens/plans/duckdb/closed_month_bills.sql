-- Every charge on the first bill that was still open when it was exported. Bills close on
-- the 5th at 08:00 in Sao Paulo.
WITH items AS (
  SELECT *, timezone('America/Sao_Paulo', export_time) AS exported FROM {{_resource}} WHERE usage_start_time IS NOT NULL
), due AS (
  SELECT *, CAST(date_trunc('month', exported) AS DATE) AS export_month,
    exported <= date_trunc('month', exported) + INTERVAL '4 days 8 hours' AS in_time
  FROM items
)
SELECT
  CASE WHEN exported IS NULL THEN month
    ELSE greatest(month, CAST(CASE WHEN in_time THEN export_month - INTERVAL 1 MONTH ELSE export_month END AS DATE)) END AS bill_month,
  month AS usage_month, billing_account_id, project_id, currency, count(*) AS line_items,
  CAST(round(sum(coalesce(gross, 0) + item_credits), 4) AS DOUBLE) AS net_cost
FROM due
GROUP BY ALL

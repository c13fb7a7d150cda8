WITH r AS (
  SELECT billing_account_id, usage_date, currency, gross, is_resource
  FROM {{_items}} AS i
  WHERE is_resource OR starts_with(source_table, 'billing_export_v1_')
),
g AS (
  SELECT billing_account_id, usage_date, currency,
    ROUND(COALESCE(SUM(gross) FILTER (WHERE is_resource), 0), 4) AS res,
    ROUND(COALESCE(SUM(gross) FILTER (WHERE NOT is_resource), 0), 4) AS std
  FROM r GROUP BY billing_account_id, usage_date, currency
)
SELECT billing_account_id, usage_date, currency, CAST(res AS DOUBLE) AS resource_gross, CAST(std AS DOUBLE) AS standard_gross,
  CAST(res - std AS DOUBLE) AS difference
FROM g

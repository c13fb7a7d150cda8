-- Monthly unit cost per SKU, exact, rounded to 8 places.
WITH g AS (
  SELECT month, sku_id, sku_description, usage.unit AS usage_unit, currency,
    SUM(CAST(usage.amount AS DECIMAL(26, 12))) AS amount,
    SUM(gross) AS gross
  FROM {{_resource}} AS r
  WHERE cost_type = 'regular'
  GROUP BY month, sku_id, sku_description, usage.unit, currency
)
SELECT month, sku_id, sku_description, usage_unit, currency, amount, gross,
  CASE WHEN amount <> 0 AND gross IS NOT NULL THEN
    sign(gross) * sign(amount) * ((2 * abs(CAST(gross * 1000000 AS HUGEINT) * 1000000) * 100000000 + abs(CAST(replace(CAST(amount AS VARCHAR), '.', '') AS HUGEINT)))
      // (2 * abs(CAST(replace(CAST(amount AS VARCHAR), '.', '') AS HUGEINT))))
  END AS unit_e8
FROM g

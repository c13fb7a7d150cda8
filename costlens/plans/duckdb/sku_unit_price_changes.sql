-- Unit cost (in units of 1e-8) against the same SKU series one calendar month before.
WITH u AS (SELECT * FROM {{_unit_costs}} AS x),
p AS (
  SELECT cur.month, cur.sku_id, cur.sku_description, cur.usage_unit, cur.currency,
    cur.unit_e8 AS unit, prev.unit_e8 AS prev
  FROM u AS cur LEFT JOIN u AS prev
    ON prev.month = cur.month - INTERVAL 1 MONTH
   AND prev.sku_id IS NOT DISTINCT FROM cur.sku_id
   AND prev.sku_description IS NOT DISTINCT FROM cur.sku_description
   AND prev.usage_unit IS NOT DISTINCT FROM cur.usage_unit
   AND prev.currency IS NOT DISTINCT FROM cur.currency
),
c AS (
  SELECT *,
    CASE WHEN prev <> 0 THEN
      sign(unit - prev) * sign(prev) * ((2 * 10000 * abs(unit - prev) + abs(prev)) // (2 * abs(prev)))
    END AS change_e2
  FROM p
)
SELECT month, sku_id, sku_description, usage_unit, currency,
  CAST(unit AS DOUBLE) / 100000000 AS unit_cost,
  CAST(prev AS DOUBLE) / 100000000 AS prev_unit_cost,
  CAST(change_e2 AS DOUBLE) / 100 AS change_pct
FROM c
WHERE abs(change_e2) >= 1000

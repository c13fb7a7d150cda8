-- One row per credit entry; the row number keeps the line items apart.
WITH rows AS (
  SELECT month, currency, credits, row_number() OVER () AS rid
  FROM {{_resource}} AS r
  WHERE len(credits) > 0
),
entries AS (
  SELECT month, currency, rid, UNNEST(credits) AS e FROM rows
)
SELECT month, e.type AS credit_type, currency,
  CAST(ROUND(SUM(CAST(e.amount AS DECIMAL(28, 6))), 4) AS DOUBLE) AS credit_amount,
  COUNT(*) AS entries,
  COUNT(DISTINCT rid) AS line_items
FROM entries
GROUP BY month, e.type, currency

-- Credits of each type against the gross cost of the same project, month and currency.
WITH g AS (
  SELECT month, project_id, currency, ROUND(SUM(gross), 4) AS gross
  FROM {{_resource}} AS r
  GROUP BY month, project_id, currency
),
e AS (
  SELECT month, project_id, currency, UNNEST(credits) AS c
  FROM {{_resource}} AS r
),
c AS (
  SELECT month, project_id, currency, c.type AS credit_type, ROUND(SUM(CAST(c.amount AS DECIMAL(28, 6))), 4) AS credit
  FROM e
  GROUP BY month, project_id, currency, c.type
)
SELECT c.month, c.project_id, c.currency, c.credit_type,
  CAST(g.gross AS DOUBLE) AS gross_cost,
  CAST(c.credit AS DOUBLE) AS credit_amount,
  CASE WHEN g.gross <> 0 THEN CAST(sign(CAST(-c.credit * 10000 AS HUGEINT)) * sign(CAST(g.gross * 10000 AS HUGEINT))
    * ((2 * 10000 * abs(CAST(-c.credit * 10000 AS HUGEINT)) + abs(CAST(g.gross * 10000 AS HUGEINT)))
       // (2 * abs(CAST(g.gross * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS coverage_pct
FROM c JOIN g
  ON g.month IS NOT DISTINCT FROM c.month AND g.project_id IS NOT DISTINCT FROM c.project_id
 AND g.currency IS NOT DISTINCT FROM c.currency

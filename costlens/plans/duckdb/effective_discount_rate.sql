WITH g AS (
  SELECT service_description, currency, ROUND(SUM(gross), 4) AS gross, ROUND(SUM(item_credits), 4) AS credits
  FROM {{_resource}} AS r
  GROUP BY service_description, currency
)
SELECT service_description, currency,
  CAST(gross AS DOUBLE) AS gross_cost,
  CAST(credits AS DOUBLE) AS total_credits,
  CASE WHEN (gross) <> 0 THEN CAST(sign(CAST((-credits) * 10000 AS HUGEINT)) * sign(CAST((gross) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((-credits) * 10000 AS HUGEINT)) + abs(CAST((gross) * 10000 AS HUGEINT))) // (2 * abs(CAST((gross) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS discount_pct
FROM g

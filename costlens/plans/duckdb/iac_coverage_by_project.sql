WITH g AS (
  SELECT project_id,
    ROUND(SUM(gross), 4) AS gross,
    ROUND(COALESCE(SUM(gross) FILTER (WHERE managed_by <> 'manual'), 0), 4) AS managed
  FROM {{_resource}} AS r
  GROUP BY project_id
)
SELECT project_id, CAST(gross AS DOUBLE) AS gross_cost, CAST(managed AS DOUBLE) AS managed_gross,
  CASE WHEN (gross) <> 0 THEN CAST(sign(CAST((managed) * 10000 AS HUGEINT)) * sign(CAST((gross) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((managed) * 10000 AS HUGEINT)) + abs(CAST((gross) * 10000 AS HUGEINT))) // (2 * abs(CAST((gross) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS managed_pct
FROM g

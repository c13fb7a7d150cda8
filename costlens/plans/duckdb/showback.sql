WITH g AS (
  SELECT environment, cost_center,
    SUM(CAST(gross_cost AS DECIMAL(38, 4))) AS gross,
    SUM(CAST(total_credits AS DECIMAL(38, 4))) AS credits,
    SUM(CAST(net_cost AS DECIMAL(38, 4))) AS net
  FROM {{cost_by_project_and_env}} AS v
  GROUP BY environment, cost_center
),
t AS (SELECT SUM(net) AS total FROM g)
SELECT environment, cost_center, CAST(gross AS DOUBLE) AS gross_cost, CAST(credits AS DOUBLE) AS total_credits,
  CAST(net AS DOUBLE) AS net_cost,
  CASE WHEN (t.total) <> 0 THEN CAST(sign(CAST((g.net) * 10000 AS HUGEINT)) * sign(CAST((t.total) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((g.net) * 10000 AS HUGEINT)) + abs(CAST((t.total) * 10000 AS HUGEINT))) // (2 * abs(CAST((t.total) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct
FROM g CROSS JOIN t

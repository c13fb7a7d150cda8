WITH p AS (
  SELECT currency, project_id, SUM(CAST(net_cost AS DECIMAL(38, 4))) AS net
  FROM {{daily_cost_by_service}} AS d
  GROUP BY currency, project_id
),
t AS (SELECT currency, SUM(net) AS total FROM p GROUP BY currency)
SELECT p.currency, p.project_id, CAST(p.net AS DOUBLE) AS net_cost,
  CASE WHEN (t.total) <> 0 THEN CAST(sign(CAST((p.net) * 10000 AS HUGEINT)) * sign(CAST((t.total) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((p.net) * 10000 AS HUGEINT)) + abs(CAST((t.total) * 10000 AS HUGEINT))) // (2 * abs(CAST((t.total) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct
FROM p JOIN t ON p.currency IS NOT DISTINCT FROM t.currency

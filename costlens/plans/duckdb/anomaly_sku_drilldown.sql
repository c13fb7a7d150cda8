WITH f AS (
  SELECT DISTINCT usage_date, project_id, project_name, service_description FROM {{flagged_anomalies}} AS x
),
s AS (
  SELECT r.usage_date, r.project_id, r.project_name, r.service_description, r.sku_id, r.sku_description,
    ROUND(SUM(r.gross) + SUM(r.item_credits), 4) AS net
  FROM {{_resource}} AS r
  JOIN f ON f.usage_date IS NOT DISTINCT FROM r.usage_date AND f.project_id IS NOT DISTINCT FROM r.project_id
    AND f.project_name IS NOT DISTINCT FROM r.project_name AND f.service_description IS NOT DISTINCT FROM r.service_description
  GROUP BY ALL
),
t AS (
  SELECT *, SUM(net) OVER (PARTITION BY usage_date, project_id, project_name, service_description) AS total FROM s
)
SELECT usage_date, project_id, project_name, service_description, sku_id, sku_description, CAST(net AS DOUBLE) AS sku_net,
  CASE WHEN (total) <> 0 THEN CAST(sign(CAST((net) * 10000 AS HUGEINT)) * sign(CAST((total) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((net) * 10000 AS HUGEINT)) + abs(CAST((total) * 10000 AS HUGEINT))) // (2 * abs(CAST((total) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS share_pct
FROM t

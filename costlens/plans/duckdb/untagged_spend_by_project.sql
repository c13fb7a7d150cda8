WITH g AS (
  SELECT project_id,
    ROUND(SUM(gross + item_credits) FILTER (WHERE cost IS NOT NULL), 4) AS net,
    ROUND(COALESCE(SUM(gross + item_credits) FILTER (WHERE cost IS NOT NULL AND (environment = 'unallocated' OR cost_center = 'unallocated')), 0), 4) AS untagged
  FROM {{_resource}} AS r
  GROUP BY project_id
)
SELECT project_id, CAST(net AS DOUBLE) AS net_cost, CAST(untagged AS DOUBLE) AS untagged_net,
  CASE WHEN (net) <> 0 THEN CAST(sign(CAST((untagged) * 10000 AS HUGEINT)) * sign(CAST((net) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((untagged) * 10000 AS HUGEINT)) + abs(CAST((net) * 10000 AS HUGEINT))) // (2 * abs(CAST((net) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS untagged_pct
FROM g

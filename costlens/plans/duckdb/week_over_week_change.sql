WITH w AS (
  SELECT week, project_id, service_description, currency, ROUND(SUM(gross) + SUM(item_credits), 4) AS net
  FROM {{_resource}} AS r
  WHERE usage_start_time IS NOT NULL
  GROUP BY week, project_id, service_description, currency
)
SELECT cur.week, cur.project_id, cur.service_description, cur.currency,
  CAST(cur.net AS DOUBLE) AS net_cost, CAST(prev.net AS DOUBLE) AS prev_net,
  CASE WHEN (prev.net) <> 0 THEN CAST(sign(CAST((cur.net - prev.net) * 10000 AS HUGEINT)) * sign(CAST((prev.net) * 10000 AS HUGEINT)) * ((2 * 10000 * abs(CAST((cur.net - prev.net) * 10000 AS HUGEINT)) + abs(CAST((prev.net) * 10000 AS HUGEINT))) // (2 * abs(CAST((prev.net) * 10000 AS HUGEINT)))) AS DOUBLE) / 100 END AS change_pct
FROM w AS cur LEFT JOIN w AS prev
  ON prev.week = cur.week - INTERVAL 7 DAY
 AND prev.project_id IS NOT DISTINCT FROM cur.project_id
 AND prev.service_description IS NOT DISTINCT FROM cur.service_description
 AND prev.currency IS NOT DISTINCT FROM cur.currency

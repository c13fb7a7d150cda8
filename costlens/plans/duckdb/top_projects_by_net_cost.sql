WITH p AS (
  SELECT currency, project_id, ROUND(SUM(gross) + SUM(item_credits), 4) AS net
  FROM {{_resource}} AS r
  WHERE project_id IS NOT NULL AND currency IS NOT NULL
  GROUP BY currency, project_id
  HAVING SUM(gross) IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY currency ORDER BY net DESC, project_id ASC) AS rk FROM p
)
SELECT currency, CAST(rk AS INTEGER) AS rank, project_id, CAST(net AS DOUBLE) AS net_cost
FROM ranked WHERE rk <= 10

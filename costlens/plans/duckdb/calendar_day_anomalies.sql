-- Baseline: every row of the series dated one to seven days earlier.
WITH daily AS (
  SELECT usage_date, project_id, project_name, service_description, net_cost,
    CAST(CAST(net_cost AS DECIMAL(38, 4)) * 10000 AS HUGEINT) AS n
  FROM {{daily_cost_by_service}} AS d
  WHERE usage_date IS NOT NULL
),
win AS (
  SELECT *,
    SUM(n) OVER w AS s,
    COUNT(n) OVER w AS c
  FROM daily
  WINDOW w AS (PARTITION BY project_id, service_description ORDER BY usage_date
               RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
),
units AS (
  SELECT *,
    CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) + c) // (2 * c)) END AS base,
    CASE WHEN c > 0 AND n IS NOT NULL THEN sign(n * c - s) * ((2 * abs(n * c - s) + c) // (2 * c)) END AS diff
  FROM win
)
SELECT usage_date, project_id, project_name, service_description, net_cost,
  CAST(base AS DOUBLE) / 10000 AS avg_cost_past_7_days,
  CAST(diff AS DOUBLE) / 10000 AS cost_difference,
  CASE WHEN base <> 0 AND diff IS NOT NULL THEN
    CAST(sign(diff) * sign(base) * ((2 * abs(diff * 10000) + abs(base)) // (2 * abs(base))) AS DOUBLE) / 100
  END AS percentage_increase,
  COALESCE(base IS NOT NULL AND diff IS NOT NULL
    AND ((base > 0 AND diff >= base) OR (base < 0 AND diff <= base))
    AND diff >= 200000, FALSE) AS is_anomaly
FROM units

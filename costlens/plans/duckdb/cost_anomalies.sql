-- Every daily row scored against the mean of up to seven preceding rows of its
-- (project, service) series. Money in integer units of 0.0001; rounding half away
-- from zero done with integer division.
WITH items AS (
  SELECT
    CAST(timezone('UTC', usage_start_time) AS DATE) AS usage_date,
    service.description AS service_description,
    project.id AS project_id,
    project.name AS project_name,
    currency,
    CAST(cost AS DECIMAL(28, 6)) AS gross,
    COALESCE(list_sum(list_transform(credits, lambda c: CAST(c.amount AS DECIMAL(28, 6)))), 0) AS credits
  FROM billing_export
  WHERE starts_with(source_table, 'billing_export_resource_v1_')
),
daily AS (
  SELECT usage_date, service_description, project_id, project_name, currency,
         CAST(ROUND(SUM(gross) + SUM(credits), 4) * 10000 AS HUGEINT) AS n
  FROM items
  GROUP BY usage_date, service_description, project_id, project_name, currency
),
win AS (
  SELECT *,
    SUM(n) OVER w AS s,
    COUNT(n) OVER w AS c
  FROM daily
  WINDOW w AS (PARTITION BY project_id, service_description
               ORDER BY usage_date ASC NULLS FIRST, project_name ASC NULLS FIRST, currency ASC NULLS FIRST
               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
),
units AS (
  SELECT *,
    CASE WHEN c > 0 THEN sign(s) * ((2 * abs(s) + c) // (2 * c)) END AS base,
    CASE WHEN c > 0 AND n IS NOT NULL THEN sign(n * c - s) * ((2 * abs(n * c - s) + c) // (2 * c)) END AS diff
  FROM win
)
SELECT
  usage_date, project_id, project_name, service_description,
  CAST(n AS DOUBLE) / 10000 AS net_cost,
  CAST(base AS DOUBLE) / 10000 AS avg_cost_past_7_days,
  CAST(diff AS DOUBLE) / 10000 AS cost_difference,
  CASE WHEN base <> 0 AND diff IS NOT NULL THEN
    CAST(sign(diff) * sign(base) * ((2 * abs(diff * 10000) + abs(base)) // (2 * abs(base))) AS DOUBLE) / 100
  END AS percentage_increase,
  COALESCE(base IS NOT NULL AND diff IS NOT NULL
    AND ((base > 0 AND diff >= base) OR (base < 0 AND diff <= base))
    AND diff >= 200000, FALSE) AS is_anomaly
FROM units

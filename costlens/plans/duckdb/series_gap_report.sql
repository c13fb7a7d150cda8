WITH d AS (
  SELECT project_id, service_description, usage_date,
    lag(usage_date, 7) OVER (PARTITION BY project_id, service_description ORDER BY usage_date) AS back7,
    lag(usage_date, 1) OVER (PARTITION BY project_id, service_description ORDER BY usage_date) AS back1
  FROM {{daily_cost_by_service}} AS x
  WHERE usage_date IS NOT NULL
)
SELECT project_id, service_description,
  MIN(usage_date) AS first_date, MAX(usage_date) AS last_date,
  COUNT(DISTINCT usage_date) AS active_days,
  CAST(date_diff('day', MIN(usage_date), MAX(usage_date)) + 1 - COUNT(DISTINCT usage_date) AS BIGINT) AS missing_days,
  CAST(COALESCE(MAX(GREATEST(date_diff('day', back1, usage_date) - 1, 0)), 0) AS BIGINT) AS longest_gap,
  COUNT(*) FILTER (WHERE date_diff('day', back7, usage_date) > 7) AS stretched_rows
FROM d
GROUP BY project_id, service_description

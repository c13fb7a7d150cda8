SELECT usage_date, environment,
  CAST(SUM(CAST(gross_cost AS DECIMAL(38, 4))) AS DOUBLE) AS gross_cost,
  CAST(SUM(CAST(total_credits AS DECIMAL(38, 4))) AS DOUBLE) AS total_credits,
  CAST(SUM(CAST(net_cost AS DECIMAL(38, 4))) AS DOUBLE) AS net_cost
FROM {{cost_by_project_and_env}} AS v
GROUP BY usage_date, environment

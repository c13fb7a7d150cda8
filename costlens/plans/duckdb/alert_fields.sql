-- Display texts: numbers rounded half away from zero from their decimal value.
SELECT usage_date, project_id, service_description,
  strftime(usage_date, '%Y-%m-%d') AS date_text,
  '`' || project_id || '`' AS project_text,
  service_description AS service_text,
  '**$' || CAST(ROUND(CAST(net_cost AS DECIMAL(38, 6)), 2) AS DECIMAL(38, 2)) || ' USD**' AS cost_text,
  '$' || CAST(ROUND(CAST(avg_cost_past_7_days AS DECIMAL(38, 6)), 2) AS DECIMAL(38, 2)) || ' USD' AS baseline_text,
  '**+' || CAST(ROUND(CAST(percentage_increase AS DECIMAL(38, 6)), 1) AS DECIMAL(38, 1)) || '%**' AS change_text
FROM {{flagged_anomalies}} AS f

-- Per series with a flag: rows, flags, red flags, first and last flagged day.
SELECT project_id, service_description,
  COUNT(*) AS scored_rows,
  COUNT(*) FILTER (WHERE is_anomaly) AS anomalies,
  COUNT(*) FILTER (WHERE is_anomaly AND percentage_increase > 200) AS red,
  MIN(usage_date) FILTER (WHERE is_anomaly) AS first_anomaly,
  MAX(usage_date) FILTER (WHERE is_anomaly) AS last_anomaly
FROM {{cost_anomalies}} AS a
GROUP BY project_id, service_description
HAVING COUNT(*) FILTER (WHERE is_anomaly) > 0

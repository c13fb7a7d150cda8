SELECT project_id, service_description, CAST(isodow(usage_date) AS INTEGER) AS iso_weekday,
  COUNT(*) AS scored_rows,
  COUNT(*) FILTER (WHERE is_anomaly) AS anomalies,
  CAST((2 * 10000 * COUNT(*) FILTER (WHERE is_anomaly) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS anomaly_share_pct
FROM {{cost_anomalies}} AS a
WHERE usage_date IS NOT NULL
GROUP BY project_id, service_description, isodow(usage_date)
HAVING COUNT(*) FILTER (WHERE is_anomaly) > 0

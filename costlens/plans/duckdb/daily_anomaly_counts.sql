-- Per day: rows scored, flagged, flagged red and without a baseline.
SELECT usage_date,
  COUNT(*) AS scored_rows,
  COUNT(*) FILTER (WHERE is_anomaly) AS anomalies,
  COUNT(*) FILTER (WHERE is_anomaly AND percentage_increase > 200) AS red,
  COUNT(*) FILTER (WHERE avg_cost_past_7_days IS NULL) AS no_baseline
FROM {{cost_anomalies}} AS a
GROUP BY usage_date

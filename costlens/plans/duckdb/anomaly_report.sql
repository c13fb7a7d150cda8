-- Every scored row with flagged rows marked red or yellow.
SELECT a.*,
  CASE WHEN is_anomaly AND percentage_increase > 200 THEN 'red' WHEN is_anomaly THEN 'yellow' END AS severity
FROM {{cost_anomalies}} AS a

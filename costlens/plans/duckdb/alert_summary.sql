-- One status row over the five latest anomalies, details newest first.
SELECT
  CASE WHEN COUNT(*) = 0 THEN 'ok' ELSE 'alert_triggered' END AS status,
  COUNT(*) AS anomalies_count,
  COALESCE(list({'usage_date': usage_date, 'project_id': project_id, 'project_name': project_name,
                 'service_description': service_description, 'net_cost': net_cost,
                 'avg_cost_past_7_days': avg_cost_past_7_days, 'percentage_increase': percentage_increase}
                ORDER BY usage_date DESC NULLS LAST, project_id ASC NULLS LAST, service_description ASC NULLS LAST,
                         project_name ASC NULLS LAST, net_cost DESC NULLS LAST), []) AS details
FROM {{latest_anomalies}} AS l

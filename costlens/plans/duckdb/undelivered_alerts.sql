SELECT usage_date, project_id, project_name, service_description,
  COUNT(*) AS posts,
  MAX(sent_at) AS last_sent_at,
  arg_max(delivery_status, (sent_at, alert_id)) AS last_status
FROM sent_alerts
GROUP BY usage_date, project_id, project_name, service_description
HAVING COUNT(*) FILTER (WHERE delivery_status = 'delivered') = 0

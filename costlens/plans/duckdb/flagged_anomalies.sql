-- Every flagged row of all history with the seven alert columns.
SELECT usage_date, project_id, project_name, service_description, net_cost, avg_cost_past_7_days, percentage_increase
FROM {{cost_anomalies}} AS a
WHERE is_anomaly

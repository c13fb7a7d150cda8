-- The five most recent flagged rows, biggest rise first within a day.
SELECT usage_date, project_id, project_name, service_description, net_cost, avg_cost_past_7_days, percentage_increase
FROM {{cost_anomalies}} AS a
WHERE is_anomaly
ORDER BY usage_date DESC NULLS LAST, cost_difference DESC NULLS LAST, project_id ASC NULLS LAST,
         service_description ASC NULLS LAST, project_name ASC NULLS LAST, net_cost DESC NULLS LAST
LIMIT 5

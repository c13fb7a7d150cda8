-- Flagged days of a series at most seven days apart are one incident.
WITH flagged AS (
  SELECT project_id, service_description, usage_date, CAST(cost_difference AS DECIMAL(28, 4)) AS extra
  FROM {{cost_anomalies}} WHERE is_anomaly AND usage_date IS NOT NULL
), marked AS (
  SELECT *, coalesce(usage_date - lag(usage_date) OVER s > 7, true) AS starts
  FROM flagged WINDOW s AS (PARTITION BY project_id, service_description ORDER BY usage_date)
), numbered AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY project_id, service_description ORDER BY usage_date) AS n FROM marked
), incidents AS (
  SELECT project_id, service_description, min(usage_date) AS first_date, max(usage_date) AS last_date,
    count(DISTINCT usage_date) AS flagged_days, CAST(sum(extra) AS DOUBLE) AS extra_cost,
    first(usage_date ORDER BY extra DESC, usage_date) AS worst_date
  FROM numbered GROUP BY project_id, service_description, n
)
SELECT i.*, (
  SELECT min(sent_at) FROM sent_alerts AS a
  WHERE a.delivery_status = 'delivered' AND a.project_id IS NOT DISTINCT FROM i.project_id
    AND a.service_description IS NOT DISTINCT FROM i.service_description AND a.usage_date BETWEEN i.first_date AND i.last_date
) AS first_alert_at
FROM incidents AS i

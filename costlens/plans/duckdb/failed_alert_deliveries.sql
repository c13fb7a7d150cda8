WITH s AS (
  SELECT *, CAST(timezone('UTC', sent_at) AS DATE) AS sent_date FROM sent_alerts
),
f AS (
  SELECT usage_date, project_id, project_name, service_description, MIN(sent_date) AS first_day
  FROM s GROUP BY usage_date, project_id, project_name, service_description
)
SELECT s.channel, s.sent_date,
  COUNT(*) AS posts,
  COUNT(*) FILTER (WHERE delivery_status = 'delivered') AS delivered,
  COUNT(*) FILTER (WHERE delivery_status = 'failed') AS failed,
  COUNT(*) FILTER (WHERE delivery_status = 'not_configured') AS not_configured,
  COUNT(DISTINCT (s.usage_date, s.project_id, s.project_name, s.service_description)) AS distinct_alerts,
  COUNT(*) FILTER (WHERE s.sent_date > f.first_day) AS repeat_posts
FROM s JOIN f
  ON f.usage_date IS NOT DISTINCT FROM s.usage_date AND f.project_id IS NOT DISTINCT FROM s.project_id
 AND f.project_name IS NOT DISTINCT FROM s.project_name AND f.service_description IS NOT DISTINCT FROM s.service_description
GROUP BY s.channel, s.sent_date

-- Flagged rows with no post of the same series-day in the sent log (NULL matches NULL).
SELECT f.*
FROM {{flagged_anomalies}} AS f
WHERE NOT EXISTS (
  SELECT 1 FROM sent_alerts s
  WHERE s.usage_date IS NOT DISTINCT FROM f.usage_date
    AND s.project_id IS NOT DISTINCT FROM f.project_id
    AND s.project_name IS NOT DISTINCT FROM f.project_name
    AND s.service_description IS NOT DISTINCT FROM f.service_description
)

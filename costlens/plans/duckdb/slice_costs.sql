-- The unfiltered anomaly view cut to April 2026 and one project.
SELECT * FROM {{cost_anomalies}} AS a
WHERE usage_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-30' AND project_id = 'atlas-shared-services'

SELECT usage_date, project_id, service_description, environment, cost_center, managed_by, cost
FROM {{_resource}} AS r

-- Daily costs with the name that each project had on the day, and its last one.
WITH items AS (SELECT * FROM {{_items}} WHERE is_resource),
names AS (
  SELECT project_id AS id, usage_date AS day, usage_start_time AS started, project_name AS name
  FROM items WHERE project_id IS NOT NULL AND usage_start_time IS NOT NULL AND project_name IS NOT NULL
),
days AS (SELECT DISTINCT project_id AS id, usage_date AS day FROM items),
named AS (
  SELECT days.id, days.day, arg_max(names.name, row(names.started, names.name)) AS name
  FROM days JOIN names ON names.id = days.id AND names.day <= days.day GROUP BY days.id, days.day
),
latest AS (SELECT id, arg_max(name, row(started, name)) AS name FROM names GROUP BY id),
costs AS (
  SELECT usage_date, service_description, project_id, currency,
    CAST(ROUND(SUM(gross), 4) AS DOUBLE) AS total_gross_cost,
    CAST(ROUND(SUM(item_credits), 4) AS DOUBLE) AS total_credits,
    CAST(ROUND(SUM(gross) + SUM(item_credits), 4) AS DOUBLE) AS net_cost
  FROM items GROUP BY ALL
)
SELECT usage_date, service_description, project_id, currency, named.name AS name_on_date, latest.name AS current_name,
  total_gross_cost, total_credits, net_cost
FROM costs LEFT JOIN named ON named.id = project_id AND named.day = usage_date LEFT JOIN latest ON latest.id = project_id

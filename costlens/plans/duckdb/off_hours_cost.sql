-- Monthly cost per project and environment, and the part outside working hours.
WITH sums AS (
  SELECT month, project_id, environment, currency,
    round(sum(gross), 4) AS gross,
    round(coalesce(sum(gross) FILTER (
      isodow(timezone('America/Sao_Paulo', usage_start_time)) >= 6
      OR hour(timezone('America/Sao_Paulo', usage_start_time)) NOT BETWEEN 8 AND 17), 0), 4) AS off
  FROM {{_resource}}
  WHERE usage_start_time IS NOT NULL AND cost IS NOT NULL
  GROUP BY ALL
), units AS (
  SELECT *, CAST(gross * 10000 AS HUGEINT) AS g, CAST(off * 10000 AS HUGEINT) AS o FROM sums
)
SELECT month, project_id, environment, currency, CAST(gross AS DOUBLE) AS gross_cost, CAST(off AS DOUBLE) AS off_hours_cost,
  CAST(CASE WHEN g <> 0 THEN sign(o) * sign(g) * ((2 * abs(o) * 10000 + abs(g)) // (2 * abs(g))) END AS DOUBLE) / 10000 AS off_hours_share
FROM units

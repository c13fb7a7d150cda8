WITH r AS (
  SELECT usage_date, gross, epoch_us(export_time) - epoch_us(usage_end_time) AS lag_us
  FROM {{_resource}} AS x
  WHERE usage_start_time IS NOT NULL
)
SELECT usage_date,
  COUNT(*) AS line_items,
  COUNT(*) FILTER (WHERE lag_us > 86400000000) AS late_items,
  CAST(ROUND(COALESCE(SUM(gross) FILTER (WHERE lag_us > 86400000000), 0), 4) AS DOUBLE) AS late_gross_cost,
  CAST(MAX(lag_us) AS DOUBLE) / 3600000000 AS max_lag_hours
FROM r
GROUP BY usage_date

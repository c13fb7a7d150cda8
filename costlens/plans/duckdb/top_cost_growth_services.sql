WITH m AS (
  SELECT project_id, service_description, currency,
    COALESCE(ROUND(SUM(gross) FILTER (WHERE month = DATE '2026-05-01') + SUM(item_credits) FILTER (WHERE month = DATE '2026-05-01'), 4), 0) AS a,
    COALESCE(ROUND(SUM(gross) FILTER (WHERE month = DATE '2026-06-01') + SUM(item_credits) FILTER (WHERE month = DATE '2026-06-01'), 4), 0) AS b
  FROM {{_resource}} AS r
  WHERE month IN (DATE '2026-05-01', DATE '2026-06-01')
  GROUP BY project_id, service_description, currency
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY b - a DESC, project_id ASC NULLS LAST, service_description ASC NULLS LAST,
                                        currency ASC NULLS LAST) AS rk
  FROM m
)
SELECT CAST(rk AS INTEGER) AS rank, project_id, service_description, currency,
  CAST(a AS DOUBLE) AS net_a, CAST(b AS DOUBLE) AS net_b, CAST(b - a AS DOUBLE) AS growth
FROM ranked WHERE rk <= 10

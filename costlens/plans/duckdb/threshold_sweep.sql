-- Flag counts under each (ratio, amount) threshold pair, on the rounded baseline and difference.
WITH pairs(min_ratio, min_amount) AS (
  VALUES (1.0, 20.0), (0.5, 20.0), (2.0, 20.0), (1.0, 50.0), (0.5, 10.0)
),
a AS (
  SELECT *, CAST(round(avg_cost_past_7_days * 10000) AS HUGEINT) AS b, CAST(round(cost_difference * 10000) AS HUGEINT) AS d
  FROM {{cost_anomalies}} AS x
),
flags AS (
  SELECT p.min_ratio, p.min_amount, a.project_id, a.service_description, a.percentage_increase
  FROM pairs p JOIN a ON a.b IS NOT NULL AND a.d IS NOT NULL
    AND ((a.b > 0 AND a.d >= a.b * p.min_ratio) OR (a.b < 0 AND a.d <= a.b * p.min_ratio))
    AND a.d >= p.min_amount * 10000
)
SELECT p.min_ratio::DOUBLE AS min_ratio, p.min_amount::DOUBLE AS min_amount,
  COUNT(f.min_ratio) AS anomalies,
  COUNT(f.min_ratio) FILTER (WHERE f.percentage_increase > 200) AS red,
  COUNT(DISTINCT CASE WHEN f.min_ratio IS NOT NULL THEN (f.project_id, f.service_description) END) AS series
FROM pairs p LEFT JOIN flags f ON f.min_ratio = p.min_ratio AND f.min_amount = p.min_amount
GROUP BY p.min_ratio, p.min_amount

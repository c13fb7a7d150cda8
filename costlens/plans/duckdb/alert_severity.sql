-- Flagged rows graded red (above 200 percent) or yellow, with the chat colour.
SELECT f.*,
  CASE WHEN percentage_increase > 200 THEN 'red' ELSE 'yellow' END AS severity,
  CAST(CASE WHEN percentage_increase > 200 THEN 15158332 ELSE 15844367 END AS INTEGER) AS color
FROM {{flagged_anomalies}} AS f

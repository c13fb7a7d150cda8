-- Exact sums of the daily view's rounded measures per currency.
SELECT currency,
  CAST(SUM(CAST(total_gross_cost AS DECIMAL(38, 4))) AS DOUBLE) AS total_gross_cost,
  CAST(SUM(CAST(total_credits AS DECIMAL(38, 4))) AS DOUBLE) AS total_credits,
  CAST(SUM(CAST(net_cost AS DECIMAL(38, 4))) AS DOUBLE) AS net_cost
FROM {{daily_cost_by_service}} AS d
GROUP BY currency

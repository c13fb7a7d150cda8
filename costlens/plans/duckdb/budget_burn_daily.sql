-- Every budget on every day of its month, by a plain join of conditions.
WITH items AS (
  SELECT billing_account_id, project_id, currency, usage_date, sum(coalesce(gross, 0) + item_credits) AS net
  FROM {{_resource}} GROUP BY ALL
), days AS (
  SELECT *, CAST(unnest(generate_series(month, last_day(month), INTERVAL 1 DAY)) AS DATE) AS day FROM budgets
), spent AS (
  SELECT d.budget_id, d.day, d.amount, round(coalesce(sum(i.net), 0), 4) AS cost
  FROM days AS d LEFT JOIN items AS i
    ON i.currency = d.currency AND i.usage_date BETWEEN d.month AND d.day
    AND (d.billing_account_id IS NULL OR i.billing_account_id = d.billing_account_id)
    AND (d.project_id IS NULL OR i.project_id = d.project_id)
  GROUP BY ALL
), units AS (
  SELECT *, CAST(cost * 10000 AS HUGEINT) AS c, CAST(CAST(amount AS DECIMAL(28, 6)) * 1000000 AS HUGEINT) AS a FROM spent
)
SELECT budget_id, day AS usage_date, CAST(cost AS DOUBLE) AS cost_to_date,
  CAST(CASE WHEN a <> 0 THEN sign(c) * sign(a) * ((2 * abs(c) * 1000000 + abs(a)) // (2 * abs(a))) END AS DOUBLE) / 10000 AS spent_share,
  CAST(sign(c) * ((2 * abs(c) * day(last_day(day)) + day(day)) // (2 * day(day))) AS DOUBLE) / 10000 AS projected_cost
FROM units

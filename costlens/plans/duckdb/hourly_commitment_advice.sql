-- Every hourly cost, and 0, tried as the commitment of its account; the cheapest stays.
WITH hourly AS (
  SELECT billing_account_id, currency, date_trunc('hour', timezone('UTC', usage_start_time)) AS hour, greatest(sum(gross), 0) AS cost
  FROM {{_resource}}
  WHERE cost_type = 'regular' AND cost IS NOT NULL
    AND usage_start_time >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND usage_start_time < TIMESTAMPTZ '2026-07-01 00:00:00+00'
  GROUP BY ALL
), tried AS (
  SELECT DISTINCT billing_account_id, currency, unnest([cost, 0]) AS c FROM hourly
), totals AS (
  SELECT t.billing_account_id, t.currency, t.c, sum(h.cost) AS on_demand,
    t.c * 4344 * 7 / 10 + sum(greatest(h.cost - t.c, 0)) AS total,
    CAST((t.c * 4344 - sum(least(h.cost, t.c))) * 1000000 AS HUGEINT) AS unused, CAST(t.c * 4344 * 1000000 AS HUGEINT) AS committed
  FROM tried AS t JOIN hourly AS h ON t.billing_account_id IS NOT DISTINCT FROM h.billing_account_id AND t.currency IS NOT DISTINCT FROM h.currency
  GROUP BY 1, 2, 3
)
SELECT billing_account_id, currency, CAST(c AS DOUBLE) AS hourly_commitment, CAST(round(on_demand, 4) AS DOUBLE) AS on_demand_cost,
  round(CAST(total AS DOUBLE), 4) AS committed_cost,
  CAST(CASE WHEN committed > 0 THEN (2 * unused * 10000 + committed) // (2 * committed) END AS DOUBLE) / 10000 AS unused_share
FROM totals
QUALIFY row_number() OVER (PARTITION BY billing_account_id, currency ORDER BY total, c) = 1

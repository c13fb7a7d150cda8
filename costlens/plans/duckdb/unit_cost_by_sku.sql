SELECT month, sku_id, sku_description, usage_unit, currency,
  CAST(amount AS DOUBLE) AS usage_amount,
  CAST(ROUND(gross, 4) AS DOUBLE) AS gross_cost,
  CAST(unit_e8 AS DOUBLE) / 100000000 AS unit_cost
FROM {{_unit_costs}} AS u

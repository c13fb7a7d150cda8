WITH rows AS (
  SELECT labels, row_number() OVER () AS rid FROM {{_resource}} AS r
),
entries AS (
  SELECT rid, UNNEST(labels) AS l FROM rows
),
keys AS (
  SELECT l.key AS label_key,
    COUNT(DISTINCT rid) AS line_items,
    COUNT(*) AS entries,
    COUNT(DISTINCT l.value) AS distinct_values,
    COUNT(*) FILTER (WHERE l.value IS NULL) AS null_values,
    COUNT(*) FILTER (WHERE l.value = '') AS empty_values
  FROM entries
  GROUP BY l.key
)
SELECT k.*,
  k.label_key IN (SELECT label_key FROM allocation_rules) AS allocated,
  k.label_key NOT IN (SELECT label_key FROM allocation_rules)
    AND lower(k.label_key) IN (SELECT label_key FROM allocation_rules) AS case_variant
FROM keys AS k

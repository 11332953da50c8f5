WITH
-- include: _usage.sql
SELECT ing_id, ing_name, ing_meas, sum(weight)::bigint AS ordered_weight, sum(weight * unit_cost) AS total_cost
FROM usage
WHERE ing_id IS NOT NULL
GROUP BY ALL

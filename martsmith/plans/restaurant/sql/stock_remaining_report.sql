WITH
-- include: _usage.sql
SELECT ing_id, inv_id, ing_name, ordered_weight, ing_weight, quantity,
       ing_weight::bigint * quantity AS total_inv_weight,
       total_inv_weight - ordered_weight AS remaining_weight,
       100 * (remaining_weight / nullif(total_inv_weight, 0)) AS remaining_pct
FROM (SELECT ing_id, ing_name, ing_weight, sum(weight)::bigint AS ordered_weight FROM usage GROUP BY ALL)
LEFT JOIN inventory ON item_id = ing_id

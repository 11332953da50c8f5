WITH
-- include: _usage.sql
SELECT usage.item_id, ing_id, recipe_quantity, inv_id, sum(weight)::bigint AS ordered_weight, ing_weight, quantity,
       ing_weight::bigint * quantity AS total_inv_weight, total_inv_weight - ordered_weight AS remaining_weight
FROM usage LEFT JOIN inventory ON inventory.item_id = ing_id
WHERE ing_id IS NOT NULL
GROUP BY usage.item_id, ing_id, recipe_quantity, inv_id, ing_weight, quantity

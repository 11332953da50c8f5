WITH
-- include: _usage.sql
SELECT item_id, ing_id, recipe_quantity, item_name, ing_name, ing_price, ing_weight,
       sum(units)::bigint AS order_quantity,
       sum(weight)::bigint AS ordered_weight, unit_cost, sum(weight) * min(unit_cost) AS ingredient_cost
FROM usage
GROUP BY ALL

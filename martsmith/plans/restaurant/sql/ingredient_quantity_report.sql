WITH
-- include: _usage.sql
SELECT item_id, ing_id, recipe_quantity, sku, item_name, ing_name, sum(units)::bigint AS order_quantity
FROM usage
GROUP BY ALL

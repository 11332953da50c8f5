WITH costs AS (
    SELECT recipe_id, quantity * (ing_price / nullif(ing_weight, 0)) AS cost
    FROM recipes LEFT JOIN ingredients USING (ing_id)
),
items AS (
    SELECT item_id, item_name, item_price, (SELECT sum(cost) FROM costs WHERE recipe_id = sku) AS item_cost,
           (SELECT count(*) FROM costs WHERE recipe_id = sku AND cost IS NULL) AS uncosted_rows,
           (SELECT coalesce(sum(quantity), 0) FROM order_lines l WHERE l.item_id = m.item_id)::bigint AS units_sold
    FROM menu_items m
)
SELECT item_id, item_name, item_price, item_cost, uncosted_rows, item_price - item_cost AS unit_margin, units_sold,
       units_sold * unit_margin AS total_margin
FROM items

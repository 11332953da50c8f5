usage AS (
    SELECT l.item_id, l.created_at, l.quantity AS units, m.sku, m.item_name, r.ing_id, r.quantity AS recipe_quantity,
           l.quantity::bigint * r.quantity AS weight, i.ing_name, i.ing_meas, i.ing_price, i.ing_weight,
           i.ing_price / nullif(i.ing_weight, 0) AS unit_cost
    FROM order_lines l
    LEFT JOIN menu_items m ON m.item_id = l.item_id
    LEFT JOIN recipes r ON r.recipe_id = m.sku
    LEFT JOIN ingredients i ON i.ing_id = r.ing_id
),
levels AS (
    SELECT ing_id,
           (ing_weight * (SELECT coalesce(sum(quantity), 0) FROM inventory WHERE item_id = i.ing_id))::bigint
               AS opening_weight,
           (SELECT coalesce(sum(weight), 0) FROM usage WHERE usage.ing_id = i.ing_id)::bigint AS used_weight
    FROM ingredients i
)

all_rows AS (
    SELECT 'order_lines' AS table_name, row_id AS number_key, NULL::varchar AS text_key, to_json(t) AS content
    FROM order_lines t
    UNION ALL SELECT 'menu_items', NULL, item_id, to_json(t) FROM menu_items t
    UNION ALL SELECT 'addresses', add_id, NULL, to_json(t) FROM addresses t
    UNION ALL SELECT 'ingredients', NULL, ing_id, to_json(t) FROM ingredients t
    UNION ALL SELECT 'recipes', row_id, NULL, to_json(t) FROM recipes t
    UNION ALL SELECT 'inventory', inv_id, NULL, to_json(t) FROM inventory t
    UNION ALL SELECT 'staff', NULL, staff_id, to_json(t) FROM staff t
    UNION ALL SELECT 'shifts', NULL, shift_id, to_json(t) FROM shifts t
    UNION ALL SELECT 'rota', row_id, NULL, to_json(t) FROM rota t
),
cells AS (
    SELECT table_name, number_key, unnest(json_keys(content)) AS column_name, unnest(content ->> '$.*') AS value,
           generate_subscripts(json_keys(content), 1) AS place
    FROM all_rows
),
enforced_references (table_name, column_name, parent, parent_column) AS (VALUES
    ('order_lines', 'item_id', 'menu_items', 'item_id'), ('order_lines', 'add_id', 'addresses', 'add_id'),
    ('recipes', 'recipe_id', 'menu_items', 'sku'), ('recipes', 'ing_id', 'ingredients', 'ing_id'),
    ('rota', 'staff_id', 'staff', 'staff_id'), ('rota', 'shift_id', 'shifts', 'shift_id')
)

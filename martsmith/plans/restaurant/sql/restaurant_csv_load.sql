WITH good_menu AS (
    SELECT item_id, sku, concat(item_id, sku, item_name, item_cat, item_size) AS text
    FROM menu_items
    WHERE length(item_id) <= 10 AND length(sku) <= 20 AND length(item_name) <= 100 AND length(item_cat) <= 100
      AND length(item_size) <= 10
),
good_addresses AS (
    SELECT add_id, concat(delivery_address1, delivery_address2, delivery_city, delivery_zipcode) AS text
    FROM addresses
    WHERE length(delivery_address1) <= 200 AND coalesce(length(delivery_address2), 0) <= 200
      AND length(delivery_city) <= 50 AND length(delivery_zipcode) <= 20
),
good_ingredients AS (
    SELECT ing_id, concat(ing_id, ing_name, ing_meas) AS text
    FROM ingredients
    WHERE length(ing_id) <= 10 AND length(ing_name) <= 200 AND length(ing_meas) <= 20
),
good_staff AS (
    SELECT staff_id, concat(staff_id, first_name, last_name, job_title) AS text
    FROM staff
    WHERE length(staff_id) <= 20 AND length(first_name) <= 20 AND length(last_name) <= 20 AND length(job_title) <= 100
),
good_shifts AS (
    SELECT shift_id, concat(shift_id, day_of_week, start_time, end_time) AS text
    FROM shifts
    WHERE length(shift_id) <= 20 AND length(day_of_week) <= 10
      AND regexp_full_match(COLUMNS('_time$'), '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
),
loaded AS (
    SELECT 'menu_items' AS table_name, text FROM good_menu
    UNION ALL SELECT 'addresses', text FROM good_addresses
    UNION ALL SELECT 'ingredients', text FROM good_ingredients
    UNION ALL SELECT 'staff', text FROM good_staff
    UNION ALL SELECT 'shifts', text FROM good_shifts
    UNION ALL SELECT 'inventory', item_id FROM inventory WHERE length(item_id) <= 10
    UNION ALL
    SELECT 'order_lines', order_id || item_id
    FROM order_lines
    WHERE COLUMNS(*) IS NOT NULL AND length(order_id) <= 10
      AND item_id IN (SELECT item_id FROM good_menu) AND add_id IN (SELECT add_id FROM good_addresses)
    UNION ALL
    SELECT 'recipes', recipe_id || ing_id
    FROM recipes
    WHERE recipe_id IN (SELECT sku FROM good_menu) AND ing_id IN (SELECT ing_id FROM good_ingredients)
    UNION ALL
    SELECT 'rota', rota_id || shift_id || staff_id
    FROM (SELECT DISTINCT * FROM rota)
    WHERE length(rota_id) <= 20
      AND shift_id IN (SELECT shift_id FROM good_shifts) AND staff_id IN (SELECT staff_id FROM good_staff)
),
-- include: _rows.sql
, names AS (
    SELECT unnest(['order_lines', 'menu_items', 'addresses', 'ingredients', 'recipes', 'inventory', 'staff',
                   'shifts', 'rota']) AS table_name
)
SELECT table_name, rows_read, rows_loaded, rows_read - rows_loaded AS rows_rejected, text_chars
FROM (SELECT table_name, count(content) AS rows_read FROM names LEFT JOIN all_rows USING (table_name) GROUP BY ALL)
JOIN (
    SELECT table_name, count(text) AS rows_loaded, coalesce(sum(length(text)), 0)::bigint AS text_chars
    FROM names LEFT JOIN loaded USING (table_name)
    GROUP BY ALL
) USING (table_name)

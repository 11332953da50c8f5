WITH judged_menu AS (
    SELECT *, CASE WHEN length(item_id) > 10 THEN 'max_length:item_id'
                   WHEN length(sku) > 20 THEN 'max_length:sku'
                   WHEN length(item_name) > 100 THEN 'max_length:item_name'
                   WHEN length(item_cat) > 100 THEN 'max_length:item_cat'
                   WHEN length(item_size) > 10 THEN 'max_length:item_size' END AS reason
    FROM menu_items
),
judged_addresses AS (
    SELECT *, CASE WHEN length(delivery_address1) > 200 THEN 'max_length:delivery_address1'
                   WHEN length(delivery_address2) > 200 THEN 'max_length:delivery_address2'
                   WHEN length(delivery_city) > 50 THEN 'max_length:delivery_city'
                   WHEN length(delivery_zipcode) > 20 THEN 'max_length:delivery_zipcode' END AS reason
    FROM addresses
),
judged_ingredients AS (
    SELECT *, CASE WHEN length(ing_id) > 10 THEN 'max_length:ing_id'
                   WHEN length(ing_name) > 200 THEN 'max_length:ing_name'
                   WHEN length(ing_meas) > 20 THEN 'max_length:ing_meas' END AS reason
    FROM ingredients
),
judged_staff AS (
    SELECT *, CASE WHEN length(staff_id) > 20 THEN 'max_length:staff_id'
                   WHEN length(first_name) > 20 THEN 'max_length:first_name'
                   WHEN length(last_name) > 20 THEN 'max_length:last_name'
                   WHEN length(job_title) > 100 THEN 'max_length:job_title' END AS reason
    FROM staff
),
judged_shifts AS (
    SELECT *, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?' AS clock_time,
           CASE WHEN length(shift_id) > 20 THEN 'max_length:shift_id'
                WHEN length(day_of_week) > 10 THEN 'max_length:day_of_week'
                WHEN NOT regexp_full_match(start_time, clock_time) THEN 'clock_time:start_time'
                WHEN NOT regexp_full_match(end_time, clock_time) THEN 'clock_time:end_time' END AS reason
    FROM shifts
),
reasons (table_name, reject_reason) AS (
    SELECT 'menu_items', reason FROM judged_menu
    UNION ALL SELECT 'addresses', reason FROM judged_addresses
    UNION ALL SELECT 'ingredients', reason FROM judged_ingredients
    UNION ALL SELECT 'staff', reason FROM judged_staff
    UNION ALL SELECT 'shifts', reason FROM judged_shifts
    UNION ALL SELECT 'inventory', 'max_length:item_id' FROM inventory WHERE length(item_id) > 10
    UNION ALL
    SELECT 'recipes', CASE
        WHEN length(recipe_id) > 20 THEN 'max_length:recipe_id'
        WHEN length(ing_id) > 10 THEN 'max_length:ing_id'
        WHEN recipe_id NOT IN (SELECT sku FROM judged_menu WHERE reason IS NULL) THEN 'reference:recipe_id'
        WHEN ing_id NOT IN (SELECT ing_id FROM judged_ingredients WHERE reason IS NULL) THEN 'reference:ing_id' END
    FROM recipes
    UNION ALL
    SELECT 'order_lines', CASE
        WHEN item_id IS NULL THEN 'not_null:item_id'
        WHEN quantity IS NULL THEN 'not_null:quantity'
        WHEN cust_id IS NULL THEN 'not_null:cust_id'
        WHEN delivery IS NULL THEN 'not_null:delivery'
        WHEN add_id IS NULL THEN 'not_null:add_id'
        WHEN length(order_id) > 10 THEN 'max_length:order_id'
        WHEN length(item_id) > 10 THEN 'max_length:item_id'
        WHEN item_id NOT IN (SELECT item_id FROM judged_menu WHERE reason IS NULL) THEN 'reference:item_id'
        WHEN add_id NOT IN (SELECT add_id FROM judged_addresses WHERE reason IS NULL) THEN 'reference:add_id' END
    FROM order_lines
    UNION ALL
    SELECT 'rota', CASE
        WHEN shift_id IS NULL THEN 'not_null:shift_id'
        WHEN staff_id IS NULL THEN 'not_null:staff_id'
        WHEN length(rota_id) > 20 THEN 'max_length:rota_id'
        WHEN length(shift_id) > 20 THEN 'max_length:shift_id'
        WHEN length(staff_id) > 20 THEN 'max_length:staff_id'
        WHEN staff_id NOT IN (SELECT staff_id FROM judged_staff WHERE reason IS NULL) THEN 'reference:staff_id'
        WHEN shift_id NOT IN (SELECT shift_id FROM judged_shifts WHERE reason IS NULL) THEN 'reference:shift_id'
        WHEN row_number() OVER (PARTITION BY row_id) > 1 THEN 'unique:row_id' END
    FROM rota
)
SELECT table_name, reject_reason, count(*) AS rows_rejected FROM reasons WHERE reject_reason IS NOT NULL GROUP BY ALL

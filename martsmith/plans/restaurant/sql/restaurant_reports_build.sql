WITH menu_items AS (
    FROM main.menu_items
    WHERE length(item_id) <= 10 AND length(sku) <= 20 AND length(item_name) <= 100 AND length(item_cat) <= 100
      AND length(item_size) <= 10
),
addresses AS (
    FROM main.addresses
    WHERE length(delivery_address1) <= 200 AND coalesce(length(delivery_address2), 0) <= 200
      AND length(delivery_city) <= 50 AND length(delivery_zipcode) <= 20
),
ingredients AS (FROM main.ingredients WHERE length(ing_id) <= 10 AND length(ing_name) <= 200 AND length(ing_meas) <= 20),
inventory AS (FROM main.inventory WHERE length(item_id) <= 10),
staff AS (
    FROM main.staff
    WHERE length(staff_id) <= 20 AND length(first_name) <= 20 AND length(last_name) <= 20 AND length(job_title) <= 100
),
shifts AS (
    FROM main.shifts
    WHERE length(shift_id) <= 20 AND length(day_of_week) <= 10
      AND regexp_full_match(COLUMNS('_time$'), '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
),
order_lines AS (
    FROM main.order_lines
    WHERE COLUMNS(*) IS NOT NULL AND length(order_id) <= 10
      AND item_id IN (SELECT item_id FROM menu_items) AND add_id IN (SELECT add_id FROM addresses)
),
recipes AS (
    FROM main.recipes WHERE recipe_id IN (SELECT sku FROM menu_items) AND ing_id IN (SELECT ing_id FROM ingredients)
),
rota AS (
    FROM main.rota
    WHERE length(rota_id) <= 20 AND shift_id IN (SELECT shift_id FROM shifts) AND staff_id IN (SELECT staff_id FROM staff)
),
-- include: _usage.sql
,
-- include: _entries.sql
, costs AS (
    SELECT item_id, ing_id, recipe_quantity, ing_weight, sum(weight) AS weight, sum(weight * unit_cost) AS cost
    FROM usage GROUP BY ALL
), stock AS (
    SELECT ing_weight::bigint * quantity - weight AS remaining
    FROM (SELECT ing_id, ing_weight, sum(weight) AS weight FROM costs GROUP BY ALL)
    LEFT JOIN inventory ON item_id = ing_id
)
SELECT 'orders' AS report_name, count(*) AS row_count,
       coalesce(sum(quantity::decimal(20, 0) * item_price), 0)::double AS total
FROM order_lines JOIN menu_items USING (item_id)
UNION ALL SELECT 'ingredient_cost', count(*), coalesce(sum(cost), 0) FROM costs
UNION ALL SELECT 'stock', count(*), coalesce(sum(remaining), 0) FROM stock
UNION ALL SELECT 'staff_cost', count(*), coalesce(sum(hourly_rate::double * seconds / 3600), 0) FROM entries

lines AS (
    SELECT *, quantity::decimal(20, 0) * item_price AS amount
    FROM order_lines LEFT JOIN menu_items USING (item_id) LEFT JOIN addresses USING (add_id)
)

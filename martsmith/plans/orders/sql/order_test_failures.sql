WITH
-- include: _staged.sql
SELECT 'source_line_has_order' AS test_name, order_key, count(*) AS failing_rows
FROM staged_lines ANTI JOIN staged_orders USING (order_key)
GROUP BY order_key
UNION ALL
SELECT 'line_key_unique', order_key, count(*)
FROM (SELECT order_key FROM staged_lines QUALIFY count(*) OVER (PARTITION BY order_key, line_number) > 1)
GROUP BY order_key
UNION ALL
SELECT 'fact_status_accepted', order_key, 1 FROM fact WHERE status_code NOT IN ('P', 'O', 'F')
UNION ALL
SELECT 'fact_date_valid', order_key, 1
FROM fact WHERE order_date::date NOT BETWEEN DATE '1990-01-01' AND DATE '2001-06-30'
UNION ALL
SELECT 'fact_discount_not_positive', order_key, 1 FROM fact WHERE item_discount_amount > 0

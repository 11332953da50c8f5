WITH
-- include: _lines.sql
SELECT min(row_id) AS first_row_id, order_id, created_at, item_id, quantity, count(*) - 1 AS extra_lines,
       (sum(amount) - min(amount))::decimal(28, 2) AS extra_sales
FROM lines
GROUP BY order_id, created_at, item_id, quantity, cust_id, delivery, add_id
HAVING count(*) > 1

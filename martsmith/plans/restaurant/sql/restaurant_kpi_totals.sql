WITH
-- include: _lines.sql
SELECT count(DISTINCT order_id) AS total_orders, sum(amount)::decimal(28, 2) AS total_sales,
       sum(quantity)::bigint AS total_items, total_sales / nullif(total_orders, 0) AS average_order_value,
       count(*) - count(amount) AS unpriced_lines
FROM lines

WITH
-- include: _lines.sql
SELECT delivery, count(DISTINCT order_id) AS order_count, sum(amount)::decimal(28, 2) AS total_sales,
       total_sales / order_count AS average_order_value
FROM lines
GROUP BY delivery

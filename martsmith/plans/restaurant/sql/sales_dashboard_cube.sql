WITH
-- include: _lines.sql
SELECT grouping(sales_month, item_cat, delivery_city, delivery)::int AS rolled_up,
       sales_month, item_cat, delivery_city, delivery, count(DISTINCT order_id) AS order_count,
       sum(amount)::decimal(28, 2) AS total_sales, sum(quantity)::bigint AS total_items
FROM (SELECT *, date_trunc('month', created_at)::date AS sales_month FROM lines)
GROUP BY CUBE (sales_month, item_cat, delivery_city, delivery)

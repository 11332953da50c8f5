WITH
-- include: _lines.sql
SELECT item_cat, sum(amount)::decimal(28, 2) AS total_sales, sum(quantity)::bigint AS total_items,
       count(DISTINCT order_id) AS order_count, sum(amount) / nullif((SELECT sum(amount) FROM lines), 0) AS sales_share
FROM lines
GROUP BY item_cat

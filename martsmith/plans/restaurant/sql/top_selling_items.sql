WITH
-- include: _lines.sql
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, item_name))::int AS sales_rank, item_name,
       sum(quantity)::bigint AS total_items, sum(amount)::decimal(28, 2) AS total_sales
FROM lines
WHERE amount IS NOT NULL
GROUP BY item_name
QUALIFY sales_rank <= 10

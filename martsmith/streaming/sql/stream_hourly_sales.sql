WITH
-- include: ../../plans/restaurant/sql/_lines.sql
SELECT date_trunc('hour', created_at) AS hour_start, item_cat, count(*) AS line_count,
       sum(quantity)::bigint AS total_items, sum(amount)::decimal(28, 2) AS total_sales
FROM lines
GROUP BY ALL

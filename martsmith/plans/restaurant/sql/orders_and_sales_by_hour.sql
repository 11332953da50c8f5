WITH
-- include: _lines.sql
SELECT hour(created_at)::int AS hour_of_day, count(DISTINCT order_id) AS order_count,
       sum(amount)::decimal(28, 2) AS total_sales
FROM lines
GROUP BY ALL

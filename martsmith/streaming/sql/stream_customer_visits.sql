WITH
-- include: ../../plans/restaurant/sql/_lines.sql
, marked AS (
    SELECT *,
           created_at > lag(created_at) OVER (PARTITION BY cust_id ORDER BY created_at) + INTERVAL 30 MINUTE AS is_new
    FROM lines
    WHERE cust_id IS NOT NULL
)
SELECT cust_id, min(created_at) AS visit_start, max(created_at) AS visit_end, count(*) AS line_count,
       sum(amount)::decimal(28, 2) AS total_sales
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY cust_id ORDER BY created_at) AS visit FROM marked)
GROUP BY cust_id, visit

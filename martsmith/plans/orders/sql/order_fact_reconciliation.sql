WITH
-- include: _staged.sql
, line_totals AS (
    SELECT order_key, count(*) AS line_count,
           sum(round(extended_price::decimal(20, 2) * (1 - discount_percentage) * (1 + tax_rate), 2))::decimal(26, 2)
               AS line_total
    FROM staged_lines
    GROUP BY order_key
)
SELECT coalesce(o.order_key, l.order_key) AS order_key, coalesce(l.line_count, 0) AS line_count, total_price,
       line_total,
       (total_price - line_total)::decimal(27, 2) AS difference,
       CASE WHEN o.order_key IS NULL THEN 'no_order'
            WHEN l.order_key IS NULL THEN 'no_lines'
            WHEN total_price - line_total IS NULL THEN 'unknown'
            WHEN abs(total_price - line_total) <= 0.01 * l.line_count THEN 'match'
            ELSE 'differs' END AS outcome
FROM staged_orders o FULL JOIN line_totals l ON o.order_key = l.order_key

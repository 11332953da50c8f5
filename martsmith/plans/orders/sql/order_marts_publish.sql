WITH
-- include: _staged.sql
, totals AS (
    SELECT edition, count(order_key) AS line_count, count(DISTINCT order_key) AS order_count,
           sum(extended_price)::decimal(28, 2) AS gross_amount,
           sum(round(-extended_price::decimal(20, 2) * discount_percentage, 2))::decimal(28, 2) AS discount_amount
    FROM (VALUES (1), (2)) AS editions (edition)
    LEFT JOIN (FROM staged_lines SEMI JOIN staged_orders USING (order_key))
        ON edition = 2 OR coalesce(ship_date < '2000-01-01', true)
    GROUP BY edition
)
SELECT edition, mart, if(mart = 'order_items', line_count, order_count) AS row_count, order_count, gross_amount,
       discount_amount
FROM (SELECT *, unnest(['order_items', 'order_summary', 'order_fact']) AS mart FROM totals)

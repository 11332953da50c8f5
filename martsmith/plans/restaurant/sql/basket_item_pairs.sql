WITH
-- include: _lines.sql
, baskets AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS orders, count(DISTINCT order_id) OVER () AS n
    FROM (SELECT DISTINCT order_id, item_id FROM lines WHERE quantity > 0 AND sku IS NOT NULL)
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_orders, count(*) / a.n AS support,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * a.n / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.orders, b.orders, a.n
HAVING count(*) >= 3

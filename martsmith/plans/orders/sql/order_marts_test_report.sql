WITH
-- include: _staged.sql
, results (test_name, severity, failures) AS (VALUES
    ('source_order_key_unique', 'error',
     (SELECT count(*)
      FROM (SELECT 1 FROM orders WHERE o_orderkey IS NOT NULL GROUP BY o_orderkey HAVING count(*) > 1))),
    ('source_order_key_not_null', 'error', (SELECT count(*) FROM orders WHERE o_orderkey IS NULL)),
    ('source_line_has_order', 'error', (SELECT count(*) FROM lineitem ANTI JOIN orders ON l_orderkey = o_orderkey)),
    ('fact_order_key_unique', 'error',
     (SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY order_key HAVING count(*) > 1))),
    ('fact_order_key_not_null', 'error', (SELECT count(*) FROM fact WHERE order_key IS NULL)),
    ('fact_order_in_staging', 'warn', (SELECT count(*) FROM fact ANTI JOIN staged_orders USING (order_key))),
    ('fact_status_accepted', 'error',
     (SELECT count(DISTINCT status_code) FROM fact WHERE status_code NOT IN ('P', 'O', 'F'))),
    ('fact_date_valid', 'error',
     (SELECT count(*) FROM fact WHERE order_date::date NOT BETWEEN DATE '1990-01-01' AND DATE '2001-06-30')),
    ('fact_discount_not_positive', 'error', (SELECT count(*) FROM fact WHERE item_discount_amount > 0))
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results

WITH
-- include: _staged.sql
SELECT fact.*, last_batch
FROM fact
JOIN (
    SELECT order_key, max(CASE WHEN year(ship_date) >= 2000 THEN year(ship_date) ELSE 0 END)::int AS last_batch
    FROM staged_lines
    GROUP BY order_key
) USING (order_key)

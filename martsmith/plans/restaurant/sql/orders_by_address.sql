WITH
-- include: _lines.sql
SELECT delivery_address1, delivery_address2, delivery_city, delivery_zipcode,
       count(DISTINCT order_id) AS order_count, sum(amount)::decimal(28, 2) AS total_sales
FROM lines
GROUP BY ALL

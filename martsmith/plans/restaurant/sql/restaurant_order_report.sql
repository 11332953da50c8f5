WITH
-- include: _lines.sql
SELECT row_id, order_id, item_price, quantity, item_cat, item_name, created_at,
       delivery_address1, delivery_address2, delivery_city, delivery_zipcode, delivery
FROM lines

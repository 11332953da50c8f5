staged_orders AS (
    SELECT o_orderkey AS order_key, o_custkey AS customer_key, o_orderstatus AS status_code,
           try_cast(o_totalprice::varchar AS decimal(12, 2)) AS total_price, o_orderdate AS order_date
    FROM orders
),
staged_lines AS (
    SELECT md5(l_orderkey || '-' || coalesce(l_linenumber::varchar, '_null_')) AS order_item_key,
           l_orderkey AS order_key, l_partkey AS part_key, l_linenumber AS line_number,
           try_cast(l_quantity::varchar AS decimal(12, 2)) AS quantity,
           try_cast(l_extendedprice::varchar AS decimal(12, 2)) AS extended_price,
           try_cast(l_discount::varchar AS decimal(12, 2)) AS discount_percentage,
           try_cast(l_tax::varchar AS decimal(12, 2)) AS tax_rate,
           l_shipdate AS ship_date
    FROM lineitem
),
items AS (
    SELECT order_item_key, part_key, line_number, extended_price, order_key, customer_key, order_date,
           round(-extended_price::decimal(20, 2) * discount_percentage, 2)::decimal(16, 2) AS item_discount_amount
    FROM staged_lines JOIN staged_orders USING (order_key)
),
summary AS (
    SELECT order_key, sum(extended_price)::decimal(26, 2) AS gross_item_sales_amount,
           sum(item_discount_amount)::decimal(26, 2) AS item_discount_amount
    FROM items
    GROUP BY order_key
),
fact AS (SELECT * FROM staged_orders JOIN summary USING (order_key))

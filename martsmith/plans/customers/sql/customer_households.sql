WITH RECURSIVE ties AS MATERIALIZED (
    SELECT DISTINCT cust_id, add_id
    FROM order_lines SEMI JOIN addresses USING (add_id) WHERE delivery AND cust_id IS NOT NULL
),
reached (cust_id, origin) AS (
    SELECT DISTINCT cust_id, cust_id FROM order_lines WHERE cust_id IS NOT NULL
    UNION
    SELECT other.cust_id, origin
    FROM reached JOIN ties own USING (cust_id) JOIN ties other USING (add_id)
    WHERE origin < other.cust_id
),
members AS (SELECT cust_id, min(origin) AS household_id FROM reached GROUP BY cust_id)
SELECT *
FROM members
JOIN (
    SELECT household_id, count(DISTINCT cust_id) AS household_size, count(DISTINCT add_id) AS address_count
    FROM members LEFT JOIN ties USING (cust_id)
    GROUP BY household_id
) USING (household_id)

WITH
-- include: _entries.sql
,
-- include: _lines.sql
,
-- include: _usage.sql
SELECT business_date, coalesce(sum(amount), 0)::decimal(28, 2) AS sales, coalesce(sum(food), 0) AS ingredient_cost,
       coalesce(sum(wage), 0) AS staff_cost, sales - ingredient_cost - staff_cost AS profit
FROM (
    SELECT created_at::date AS business_date, amount FROM lines
    UNION ALL BY NAME
    SELECT created_at::date AS business_date, weight * unit_cost AS food FROM usage
    UNION ALL BY NAME
    SELECT rota_date::date AS business_date, seconds / 3600 * hourly_rate AS wage FROM entries
)
GROUP BY business_date

SELECT table_name, unnest(['loaded', 'cleared', 'reloaded']) AS stage, unnest([size, 0, size]) AS row_count,
       unnest([units, 0, units])::bigint AS quantity_sum
FROM (
    SELECT 'order_lines' AS table_name, count(*) AS size, coalesce(sum(quantity), 0) AS units FROM order_lines
    UNION ALL
    SELECT 'recipes', count(*), coalesce(sum(quantity), 0) FROM recipes
)

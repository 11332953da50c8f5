WITH
-- include: _rows.sql
, lengths AS (
    SELECT characters, unnest(names) AS column_name
    FROM (VALUES
        (10, ['order_id', 'item_id', 'item_size', 'ing_id', 'day_of_week']),
        (20, ['sku', 'delivery_zipcode', 'ing_meas', 'recipe_id', 'staff_id', 'first_name', 'last_name',
              'shift_id', 'rota_id']),
        (50, ['delivery_city']),
        (100, ['item_name', 'item_cat', 'job_title']),
        (200, ['delivery_address1', 'delivery_address2', 'ing_name'])
    ) AS declared (characters, names)
),
columns AS (
    SELECT table_name, column_name, ordinal_position = 1 OR column_name = 'sku' AS is_unique
    FROM information_schema.columns
    WHERE table_name IN ('order_lines', 'menu_items', 'addresses', 'ingredients', 'recipes', 'inventory', 'staff',
                         'shifts', 'rota')
),
all_references AS (FROM enforced_references UNION ALL VALUES ('inventory', 'item_id', 'menu_items', 'item_id')),
value_counts AS (SELECT table_name, column_name, value, count(*) AS copies FROM cells GROUP BY ALL),
counted AS (SELECT * FROM columns LEFT JOIN value_counts USING (table_name, column_name)),
results AS (
    SELECT table_name, column_name, 'unique' AS check_name, count(*) FILTER (copies > 1) AS found
    FROM counted
    WHERE is_unique
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'not_null', sum(copies) FILTER (value IS NULL)
    FROM counted
    WHERE column_name <> 'delivery_address2'
    GROUP BY ALL
    UNION ALL
    SELECT table_name, column_name, 'max_length', sum(copies) FILTER (length(value) > characters)
    FROM counted JOIN lengths USING (column_name)
    GROUP BY ALL
    UNION ALL
    SELECT c.table_name, c.column_name, 'reference', sum(c.copies) FILTER (c.value IS NOT NULL AND p.value IS NULL)
    FROM counted c
    JOIN all_references USING (table_name, column_name)
    LEFT JOIN value_counts p ON p.table_name = parent AND p.column_name = parent_column AND p.value = c.value
    GROUP BY ALL
)
SELECT table_name, column_name, check_name,
       CASE WHEN table_name = 'inventory' AND check_name = 'reference' THEN 'warn' ELSE 'error' END AS severity,
       coalesce(found, 0)::bigint AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM results

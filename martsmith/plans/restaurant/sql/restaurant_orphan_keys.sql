WITH
-- include: _rows.sql
SELECT table_name, column_name, value AS missing_value, count(*) AS row_count, min(number_key) AS first_row_id
FROM cells c
JOIN (FROM enforced_references UNION ALL VALUES ('inventory', 'item_id', 'ingredients', 'ing_id'))
    USING (table_name, column_name)
WHERE value IS NOT NULL
  AND NOT EXISTS (FROM cells p WHERE p.table_name = parent AND p.column_name = parent_column AND p.value = c.value)
GROUP BY ALL

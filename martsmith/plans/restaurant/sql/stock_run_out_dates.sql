WITH
-- include: _usage.sql
, so_far AS (
    SELECT ing_id, created_at, sum(weight) OVER (PARTITION BY ing_id ORDER BY created_at) AS used
    FROM usage
    WHERE weight IS NOT NULL
)
SELECT ing_id, opening_weight, used_weight, min(created_at) FILTER (used > opening_weight) AS run_out_at
FROM levels LEFT JOIN so_far USING (ing_id)
GROUP BY ing_id, opening_weight, used_weight

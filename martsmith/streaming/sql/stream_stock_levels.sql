WITH
-- include: ../../plans/restaurant/sql/_usage.sql
SELECT *, opening_weight - used_weight AS remaining_weight,
       CASE WHEN remaining_weight <= 0 THEN 'out'
            WHEN remaining_weight::hugeint * 5 < opening_weight THEN 'low'
            ELSE 'ok' END AS status
FROM levels

WITH
-- include: _entries.sql
,
-- include: _lines.sql
, pieces AS (
    SELECT *,
           date_diff('second', greatest(starts, hour_start), least(ends, hour_start + INTERVAL 1 HOUR)) / 3600
               AS fraction
    FROM (
        SELECT *, unnest(generate_series(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS hour_start FROM entries
    )
)
SELECT hour_start, coalesce(sum(fraction), 0) AS staff_hours, coalesce(sum(fraction * hourly_rate), 0) AS staff_cost,
       count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0)::decimal(28, 2) AS sales
FROM (
    SELECT hour_start, fraction, hourly_rate FROM pieces WHERE fraction > 0
    UNION ALL BY NAME
    SELECT date_trunc('hour', created_at) AS hour_start, order_id, amount FROM lines
)
GROUP BY hour_start

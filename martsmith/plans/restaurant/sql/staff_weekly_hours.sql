WITH
-- include: _entries.sql
SELECT staff_id, date_trunc('week', rota_date)::date AS week_start, count(*) AS shift_count,
       count(DISTINCT rota_date::date) AS days_worked, sum(seconds) / 3600 AS total_hours,
       greatest(total_hours - 40, 0) AS hours_over_40, total_hours * any_value(hourly_rate) AS staff_cost
FROM entries
WHERE staff_id IS NOT NULL AND seconds IS NOT NULL
GROUP BY staff_id, week_start

WITH
-- include: _entries.sql
SELECT row_id, rota_date, first_name, last_name, hourly_rate, start_time, end_time, seconds / 3600 AS hours_in_shift,
       hours_in_shift * hourly_rate AS staff_cost
FROM entries

WITH
-- include: ../../plans/restaurant/sql/_entries.sql
SELECT rota_date::date AS work_date, count(*) AS entries, coalesce(sum(seconds) / 3600, 0) AS total_hours,
       coalesce(sum(seconds / 3600 * hourly_rate), 0) AS staff_cost,
       count(*) - count(seconds * hourly_rate) AS uncosted_entries
FROM entries
GROUP BY ALL

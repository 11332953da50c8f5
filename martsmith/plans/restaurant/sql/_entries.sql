timed_shifts AS (
    SELECT shift_id, start_time, end_time,
           [CASE WHEN regexp_full_match(text, '([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                 THEN epoch(try_cast(text AS time))::bigint END
            FOR text IN [start_time, end_time]] AS clock,
           clock[2] - clock[1] AS same_day_seconds, (same_day_seconds + 86400) % 86400 AS seconds
    FROM shifts
),
entries AS (
    SELECT *, rota_date::date + to_seconds(clock[1]) AS starts, starts + to_seconds(seconds) AS ends
    FROM (SELECT DISTINCT * FROM rota) LEFT JOIN staff USING (staff_id) LEFT JOIN timed_shifts USING (shift_id)
)

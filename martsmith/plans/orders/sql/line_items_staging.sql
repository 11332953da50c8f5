WITH
-- include: _staged.sql
SELECT * EXCLUDE (ship_date) FROM staged_lines

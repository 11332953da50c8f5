WITH
-- include: _entries.sql
SELECT a.row_id AS row_id_a, b.row_id AS row_id_b, a.staff_id, greatest(a.starts, b.starts) AS overlap_start,
       date_diff('second', overlap_start, least(a.ends, b.ends)) AS overlap_seconds
FROM entries a JOIN entries b
  ON a.staff_id = b.staff_id AND a.row_id < b.row_id AND a.starts < b.ends AND b.starts < a.ends
WHERE a.hourly_rate IS NOT NULL AND a.seconds > 0 AND b.seconds > 0

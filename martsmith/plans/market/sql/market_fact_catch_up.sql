WITH
-- include: _records.sql
SELECT * FROM staged_valid ANTI JOIN coin_rates USING (coin_id, snapshot_ts)

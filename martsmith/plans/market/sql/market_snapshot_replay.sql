WITH
-- include: _records.sql
SELECT *
FROM (
    SELECT s.*, coalesce(r.source, 'coingecko') AS source
    FROM staged_valid s LEFT JOIN coin_rates r ON r.coin_id = s.coin_id AND r.snapshot_ts = s.snapshot_ts
    UNION ALL BY NAME
    SELECT * EXCLUDE (inserted_at) FROM coin_rates ANTI JOIN staged_valid USING (coin_id, snapshot_ts)
)
WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM coin_rates)

WITH
-- include: _records.sql
SELECT n.* EXCLUDE (response_id), coalesce(r.source, 'coingecko') AS source,
       coalesce(r.inserted_at, TIMESTAMPTZ '2025-07-08 00:00:00+00') AS inserted_at
FROM newest_valid n LEFT JOIN coin_rates r ON r.coin_id = n.coin_id AND r.snapshot_ts = n.snapshot_ts
UNION ALL BY NAME
SELECT * FROM coin_rates ANTI JOIN newest_valid USING (coin_id, snapshot_ts)

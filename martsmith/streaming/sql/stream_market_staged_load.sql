WITH
-- include: ../../plans/market/sql/_records.sql
SELECT coin_id, snapshot_ts, staged.response_id AS staged_response_id, raw,
       newest_valid.response_id AS fact_response_id, newest_valid.price, quarantined
FROM staged
LEFT JOIN newest_valid USING (coin_id, snapshot_ts)
JOIN (
    SELECT coin_id, snapshot_ts, count(reject_reason) AS quarantined FROM judged GROUP BY ALL
) USING (coin_id, snapshot_ts)

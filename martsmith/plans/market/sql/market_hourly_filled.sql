WITH grid AS (
    SELECT coin_id, unnest(generate_series(
        date_trunc('hour', min(snapshot_ts)), (SELECT max(snapshot_ts) FROM coin_rates), INTERVAL 1 HOUR)) AS hour_ts
    FROM coin_rates
    GROUP BY coin_id
)
SELECT grid.coin_id, hour_ts, price, snapshot_ts AS observed_ts, snapshot_ts < hour_ts AS is_carried
FROM grid ASOF JOIN coin_rates r ON r.coin_id = grid.coin_id AND snapshot_ts <= hour_ts
WHERE snapshot_ts >= hour_ts - INTERVAL 24 HOUR

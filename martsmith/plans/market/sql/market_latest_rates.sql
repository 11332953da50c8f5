SELECT coin_id, snapshot_ts, symbol, name, price, market_cap, total_volume,
       (epoch_us(max(snapshot_ts) OVER ()) - epoch_us(snapshot_ts)) // 60000000 AS minutes_stale
FROM coin_rates
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY coin_id)

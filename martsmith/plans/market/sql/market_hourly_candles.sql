SELECT coin_id, date_trunc('hour', snapshot_ts) AS hour_start, arg_min(price, snapshot_ts) AS open_price,
       max(price) AS high_price, min(price) AS low_price, arg_max(price, snapshot_ts) AS close_price,
       count(*) AS snapshots, arg_max(total_volume, snapshot_ts) FILTER (total_volume IS NOT NULL) AS last_volume
FROM coin_rates
GROUP BY ALL

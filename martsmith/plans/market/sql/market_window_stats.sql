SELECT coin_id, snapshot_ts, price, avg(price) OVER coin AS avg_price, min(price) OVER coin AS min_price,
       max(price) OVER coin AS max_price, max(snapshot_ts) OVER coin AS current_ts,
       arg_max(price, snapshot_ts) OVER coin AS current_price
FROM coin_rates
WINDOW coin AS (PARTITION BY coin_id)

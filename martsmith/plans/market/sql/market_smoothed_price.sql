WITH RECURSIVE steps AS MATERIALIZED (
    SELECT coin_id, snapshot_ts, price, row_number() OVER in_order AS step,
           pow(0.5, (epoch_us(snapshot_ts) - epoch_us(lag(snapshot_ts) OVER in_order)) / (6 * 3600e6)) AS weight
    FROM coin_rates
    WINDOW in_order AS (PARTITION BY coin_id ORDER BY snapshot_ts)
),
smoothed AS (
    SELECT *, price::double AS smoothed_price FROM steps WHERE step = 1
    UNION ALL
    SELECT s.*, s.weight * p.smoothed_price + (1 - s.weight) * s.price
    FROM smoothed p JOIN steps s ON s.coin_id = p.coin_id AND s.step = p.step + 1
)
SELECT coin_id, snapshot_ts, price, smoothed_price FROM smoothed

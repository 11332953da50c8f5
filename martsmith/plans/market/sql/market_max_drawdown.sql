WITH
-- include: _units.sql
, falls AS (
    SELECT *, max(price) OVER so_far AS peak_price, max(units) OVER so_far AS peak,
           ((((peak - units) * 2000000 + peak) // (2 * peak)) * 0.0001)::decimal(10, 4) AS drawdown_pct
    FROM rates
    WHERE price > 0
    WINDOW so_far AS (PARTITION BY coin_id ORDER BY snapshot_ts)
),
deepest AS (
    SELECT * FROM falls QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY drawdown_pct DESC, snapshot_ts) = 1
)
SELECT coin_id, drawdown_pct,
       (SELECT min(snapshot_ts) FROM rates r WHERE r.coin_id = d.coin_id AND r.price = d.peak_price) AS peak_ts,
       peak_price, snapshot_ts AS trough_ts, price AS trough_price,
       (SELECT min(snapshot_ts) FROM rates r
        WHERE r.coin_id = d.coin_id AND r.price >= d.peak_price AND r.snapshot_ts > d.snapshot_ts) AS recovered_ts
FROM deepest d

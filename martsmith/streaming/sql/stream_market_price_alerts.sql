WITH RECURSIVE ticks AS MATERIALIZED (SELECT coin_id, snapshot_ts, price FROM coin_rates WHERE price > 0),
anchors AS (
    SELECT coin_id, min(snapshot_ts) AS snapshot_ts, 0 AS alert_no, arg_min(price, snapshot_ts) AS price,
           NULL::timestamptz AS anchor_ts, NULL::decimal(20, 8) AS anchor_price
    FROM ticks
    GROUP BY coin_id
    UNION ALL
    SELECT a.coin_id, min(t.snapshot_ts), a.alert_no + 1, arg_min(t.price, t.snapshot_ts), a.snapshot_ts, a.price
    FROM anchors a JOIN ticks t ON t.coin_id = a.coin_id AND t.snapshot_ts > a.snapshot_ts
    WHERE abs(t.price - a.price)::decimal(30, 8) * 20 >= a.price
    GROUP BY a.coin_id, a.alert_no, a.snapshot_ts, a.price
)
SELECT *, CASE WHEN price > anchor_price THEN 'up' ELSE 'down' END AS direction FROM anchors WHERE alert_no > 0

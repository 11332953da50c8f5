WITH
-- include: _units.sql
, stats AS (
    SELECT *, avg(price) OVER coin AS avg_price_24h, min(price) OVER coin AS min_price_24h,
           max(price) OVER coin AS max_price_24h, sum(units) OVER coin AS whole,
           units * count(*) OVER coin - whole AS part
    FROM rates
    WHERE snapshot_ts >= (SELECT max(snapshot_ts) FROM rates) - INTERVAL 24 HOUR
    WINDOW coin AS (PARTITION BY coin_id)
    QUALIFY snapshot_ts = max(snapshot_ts) OVER coin
)
SELECT coin_id, symbol, name, snapshot_ts AS current_ts, price AS current_price, avg_price_24h, min_price_24h,
       max_price_24h,
       (sign(part) * ((abs(part) * 2000000 + whole) // nullif(2 * whole, 0)) * 0.0001)::decimal(28, 4)
           AS deviation_pct_from_avg_24h
FROM stats

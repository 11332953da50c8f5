WITH
-- include: _units.sql
, stats AS (
    SELECT *, count(*) OVER day AS snapshots_24h, avg(price) OVER day AS avg_price_24h,
           min(price) OVER day AS min_price_24h, max(price) OVER day AS max_price_24h,
           sum(units) OVER day AS whole, units * snapshots_24h - whole AS part
    FROM rates
    WINDOW day AS (PARTITION BY coin_id ORDER BY epoch_us(snapshot_ts) RANGE 86400000000 PRECEDING)
)
SELECT coin_id, snapshot_ts, price, snapshots_24h, avg_price_24h, min_price_24h, max_price_24h,
       (sign(part) * ((abs(part) * 2000000 + whole) // nullif(2 * whole, 0)) * 0.0001)::decimal(28, 4)
           AS deviation_pct_from_avg_24h
FROM stats

WITH
-- include: _records.sql
SELECT s.snapshot_ts::date AS snapshot_date,
       CASE WHEN s.reject_reason IS NOT NULL THEN 'invalid'
            WHEN r.coin_id IS NULL THEN 'missing'
            WHEN (lower(s.symbol), s.name, s.price, s.market_cap, s.total_volume, s.high_24h, s.low_24h,
                  s.price_change_24h, s.price_change_pct_24h)
                 IS NOT DISTINCT FROM
                 (r.symbol, r.name, r.price, r.market_cap, r.total_volume, r.high_24h, r.low_24h,
                  r.price_change_24h, r.price_change_pct_24h) THEN 'equal'
            ELSE 'different' END AS outcome,
       count(*) AS row_count, min(s.snapshot_ts) AS first_ts, max(s.snapshot_ts) AS last_ts
FROM staged s LEFT JOIN coin_rates r ON r.coin_id = s.coin_id AND r.snapshot_ts = s.snapshot_ts
GROUP BY ALL

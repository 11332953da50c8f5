SELECT coin_id, gap_start, gap_end, silence // 60000000 AS gap_minutes, price_before, price_after
FROM (
    SELECT coin_id, snapshot_ts AS gap_start, lead(snapshot_ts) OVER in_order AS gap_end,
           price AS price_before, lead(price) OVER in_order AS price_after,
           epoch_us(coalesce(gap_end, max(snapshot_ts) OVER ())) - epoch_us(snapshot_ts) AS silence
    FROM coin_rates
    WINDOW in_order AS (PARTITION BY coin_id ORDER BY snapshot_ts)
)
WHERE silence > 4 * 3600000000

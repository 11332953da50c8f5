SELECT *, (row_number() OVER largest_first)::int AS cap_rank,
       market_cap / sum(market_cap) OVER (PARTITION BY snapshot_date) AS share,
       sum(market_cap) OVER largest_first / sum(market_cap) OVER (PARTITION BY snapshot_date) AS cumulative_share
FROM (
    SELECT snapshot_ts::date AS snapshot_date, coin_id, arg_max(market_cap, snapshot_ts) AS market_cap
    FROM coin_rates
    WHERE market_cap > 0
    GROUP BY ALL
)
WINDOW largest_first AS (PARTITION BY snapshot_date ORDER BY market_cap DESC, coin_id)

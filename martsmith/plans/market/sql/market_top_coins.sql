SELECT snapshot_ts,
       (row_number() OVER (PARTITION BY snapshot_ts ORDER BY market_cap DESC NULLS LAST, coin_id))::int AS cap_rank,
       coin_id, symbol, name, price, market_cap
FROM coin_rates
QUALIFY cap_rank <= 10

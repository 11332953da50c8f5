WITH quote_coin AS (
    SELECT coin_id FROM coin_rates GROUP BY coin_id
    ORDER BY arg_max_null(market_cap, snapshot_ts) DESC NULLS LAST, coin_id LIMIT 1
), quotes AS (
    SELECT snapshot_ts AS quote_ts, price AS quote_price FROM coin_rates WHERE coin_id = (FROM quote_coin) AND price > 0
)
SELECT coin_id, snapshot_ts, price, (FROM quote_coin) AS quote_coin_id, quote_ts, quote_price,
       price::double / quote_price::double AS cross_rate
FROM coin_rates ASOF LEFT JOIN quotes ON snapshot_ts >= quote_ts

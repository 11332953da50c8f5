SELECT coin_id, snapshot_ts, price, local_median, CASE WHEN price > local_median THEN 'up' ELSE 'down' END AS direction
FROM (
    SELECT *, quantile_disc(price, 0.5) OVER five AS local_median, count(*) OVER five AS prices
    FROM coin_rates
    WINDOW five AS (PARTITION BY coin_id ORDER BY snapshot_ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
WHERE prices = 5 AND local_median > 0 AND abs(price - local_median)::decimal(30, 8) * 4 > local_median

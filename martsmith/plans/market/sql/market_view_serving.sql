WITH loaded AS (
    SELECT *, snapshot_ts >= now - INTERVAL 24 HOURS AS is_recent
    FROM (SELECT *, unnest([1, 2]) AS load_no, (SELECT max(snapshot_ts) FROM coin_rates) AS now FROM coin_rates)
    WHERE load_no = 2 OR inserted_at < now - INTERVAL 6 HOURS
)
SELECT load_no, coin_id, max(snapshot_ts) AS current_ts, arg_max(price, snapshot_ts) AS current_price,
       avg(price) FILTER (is_recent) AS avg_price_24h, min(price) FILTER (is_recent) AS min_price_24h,
       max(price) FILTER (is_recent) AS max_price_24h, count(*) AS fact_rows
FROM loaded
GROUP BY load_no, coin_id
HAVING bool_or(is_recent)

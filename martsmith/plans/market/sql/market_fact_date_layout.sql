SELECT snapshot_ts::date AS snapshot_date, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count,
       min(snapshot_ts) AS first_ts, max(snapshot_ts) AS last_ts, sum(price)::decimal(30, 8) AS price_sum,
       count(*) FILTER (inserted_at > snapshot_ts + INTERVAL 1 HOUR) AS late_rows
FROM coin_rates
GROUP BY ALL

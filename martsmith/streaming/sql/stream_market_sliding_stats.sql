SELECT coin_id, date_trunc('hour', snapshot_ts) - to_hours(back) AS window_start, count(*) AS snapshots,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price,
       arg_max(price, snapshot_ts) AS last_price
FROM (SELECT *, unnest(range(24)) AS back FROM coin_rates)
GROUP BY ALL

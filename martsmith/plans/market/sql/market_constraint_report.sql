WITH checks (column_name, check_name, severity, failures) AS (
    SELECT 'coin_id, snapshot_ts', 'unique', 'error', count(*)
    FROM (SELECT 1 FROM coin_rates GROUP BY coin_id, snapshot_ts HAVING count(*) > 1)
    UNION ALL SELECT 'coin_id', 'not_null', 'error', count(*) - count(coin_id) FROM coin_rates
    UNION ALL SELECT 'snapshot_ts', 'not_null', 'error', count(*) - count(snapshot_ts) FROM coin_rates
    UNION ALL SELECT 'symbol', 'not_null', 'error', count(*) - count(symbol) FROM coin_rates
    UNION ALL SELECT 'name', 'not_null', 'error', count(*) - count(name) FROM coin_rates
    UNION ALL SELECT 'price', 'not_null', 'error', count(*) - count(price) FROM coin_rates
    UNION ALL SELECT 'source', 'not_null', 'error', count(*) - count(source) FROM coin_rates
    UNION ALL SELECT 'inserted_at', 'not_null', 'error', count(*) - count(inserted_at) FROM coin_rates
    UNION ALL SELECT 'coin_id', 'not_empty', 'error', count(*) FROM coin_rates WHERE coin_id = ''
    UNION ALL SELECT 'symbol', 'not_empty', 'error', count(*) FROM coin_rates WHERE symbol = ''
    UNION ALL SELECT 'name', 'not_empty', 'error', count(*) FROM coin_rates WHERE name = ''
    UNION ALL SELECT 'price', 'positive', 'warn', count(*) FROM coin_rates WHERE price <= 0
    UNION ALL
    SELECT 'snapshot_ts', 'whole_minute', 'error', count(*)
    FROM coin_rates
    WHERE snapshot_ts <> date_trunc('minute', snapshot_ts)
    UNION ALL
    SELECT 'price', 'within_24h_range', 'warn', count(*) FROM coin_rates WHERE price < low_24h OR price > high_24h
)
SELECT 'coin_rates' AS table_name, *,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM checks

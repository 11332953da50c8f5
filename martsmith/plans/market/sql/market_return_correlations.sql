WITH
-- include: _units.sql
, leaders AS (
    SELECT coin_id
    FROM rates WHERE market_cap IS NOT NULL GROUP BY coin_id ORDER BY max(market_cap) DESC, coin_id LIMIT 10
),
closes AS (
    SELECT coin_id, date_trunc('hour', snapshot_ts) AS hour, arg_max(units, snapshot_ts) AS units
    FROM rates
    WHERE price > 0
    GROUP BY ALL
),
returns AS (
    SELECT c.coin_id, c.hour, ln(c.units / p.units) AS change
    FROM closes c JOIN closes p ON p.coin_id = c.coin_id AND p.hour = c.hour - INTERVAL 1 HOUR
)
SELECT r.coin_id, l.coin_id AS leader_id, count(*) AS hours,
       CASE WHEN count(DISTINCT r.change) > 1 AND count(DISTINCT l.change) > 1
            THEN corr(r.change, l.change) END AS correlation
FROM returns r JOIN (FROM returns SEMI JOIN leaders USING (coin_id)) l ON l.hour = r.hour AND l.coin_id <> r.coin_id
GROUP BY r.coin_id, l.coin_id
HAVING count(*) >= 6

WITH
-- include: _units.sql
, steps AS (
    SELECT *, snapshot_ts::date AS snapshot_date,
           ln(units / lag(units) OVER (PARTITION BY coin_id, snapshot_ts::date ORDER BY snapshot_ts)) AS step
    FROM rates
    WHERE price > 0
),
days AS (
    SELECT coin_id, snapshot_date, arg_max(price, snapshot_ts) AS close_price,
           arg_max(units, snapshot_ts)::hugeint AS units,
           sqrt(sum(step * step)) AS volatility
    FROM steps
    GROUP BY ALL
),
returns AS (
    SELECT d.*, d.units - p.units AS part, p.units AS whole,
           (sign(part) * ((abs(part) * 2000000 + whole) // (2 * whole)) * 0.0001)::decimal(28, 4) AS return_pct
    FROM days d LEFT JOIN days p ON p.coin_id = d.coin_id AND p.snapshot_date = d.snapshot_date - 1
)
SELECT coin_id, snapshot_date, close_price, return_pct, volatility,
       CASE WHEN return_pct IS NOT NULL
            THEN (rank() OVER (PARTITION BY snapshot_date ORDER BY return_pct DESC NULLS LAST))::int END AS gain_rank
FROM returns

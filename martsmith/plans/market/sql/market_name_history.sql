WITH marked AS (
    SELECT *,
           (symbol, name) IS DISTINCT FROM lag((symbol, name)) OVER (PARTITION BY coin_id ORDER BY snapshot_ts)
               AS is_new
    FROM coin_rates
),
numbered AS (
    SELECT *, (count_if(is_new) OVER (PARTITION BY coin_id ORDER BY snapshot_ts))::int AS version_no FROM marked
)
SELECT coin_id, version_no, symbol, name, min(snapshot_ts) AS valid_from,
       lead(min(snapshot_ts)) OVER (PARTITION BY coin_id ORDER BY version_no) AS valid_to, count(*) AS snapshots
FROM numbered
GROUP BY coin_id, version_no, symbol, name

WITH
-- include: _records.sql
, observations AS (
    SELECT *, (name, cca2, region, subregion, population) AS state
    FROM records
    WHERE cca3 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cca3, fetched_at ORDER BY response_id DESC, record_no DESC) = 1
),
changes AS (
    SELECT * FROM observations QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cca3 ORDER BY fetched_at)
)
SELECT cca3, (row_number() OVER in_order)::int AS version_no, name, cca2, region, subregion, population,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cca3 ORDER BY fetched_at)

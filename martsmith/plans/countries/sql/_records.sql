-- include: ../../feeds/sql/_responses.sql
, records AS (
    SELECT response_id, record_no, fetched_at, required AS name, element ->> 'cca2' AS cca2, element ->> 'cca3' AS cca3,
           element ->> 'region' AS region, element ->> 'subregion' AS subregion,
           CASE WHEN json_type(element, '$.population') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(element ->> 'population' AS bigint) END AS population
    FROM loaded
    WHERE feed = 'countries'
),
latest AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY cca3) AS first_seen
    FROM records
    WHERE cca3 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cca3 ORDER BY fetched_at DESC, response_id DESC, record_no DESC) = 1
)

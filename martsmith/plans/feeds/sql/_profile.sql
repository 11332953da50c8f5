-- include: _responses.sql
, records AS (
    SELECT feed, fetched_at::date AS fetch_date, element,
           count(*) OVER (PARTITION BY feed, fetched_at::date) AS of_the_day
    FROM elements
    WHERE json_type(element) = 'OBJECT'
),
fields AS (SELECT *, unnest(json_keys(element)) AS field, unnest(json_type(element, '$.*')) AS kind FROM records),
profile AS (
    SELECT feed, fetch_date, field,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS records, count(*) / any_value(of_the_day) AS share
    FROM fields
    GROUP BY ALL
)

responses AS (
    SELECT feed, response_id, fetched_at, http_status, count(*) AS copies,
           CASE WHEN json_valid(body) THEN body::json END AS document
    FROM (SELECT 'market' AS feed, * FROM market_responses UNION ALL SELECT 'countries', * FROM country_responses)
    GROUP BY feed, response_id, fetched_at, http_status, body
),
elements AS (
    SELECT *, element ->> CASE feed WHEN 'market' THEN '$.id' ELSE '$.name.common' END AS required
    FROM (
        SELECT feed, response_id, fetched_at, unnest(list) AS element, generate_subscripts(list, 1)::int AS record_no
        FROM (SELECT *, document -> '$[*]' AS list FROM responses)
        WHERE http_status = 200 AND json_type(document) = 'ARRAY'
    )
),
loaded AS (
    SELECT * FROM elements QUALIFY bool_and(required IS NOT NULL) OVER (PARTITION BY feed, response_id)
)

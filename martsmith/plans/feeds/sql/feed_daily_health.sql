WITH audit AS (
-- include: feed_response_audit.sql
)
SELECT feed, fetched_at::date AS fetch_date, count(*) AS responses,
       count(*) FILTER (outcome = 'request_failed') AS failed_requests,
       count(*) FILTER (outcome IN ('not_json', 'not_a_list', 'bad_record')) AS malformed,
       count(*) FILTER (outcome = 'empty') AS empty,
       count(*) FILTER (outcome = 'ok') / count(*) AS ok_share,
       sum(copies - 1)::bigint AS redeliveries,
       coalesce(sum(records) FILTER (outcome = 'ok'), 0)::bigint AS records,
       max(fetched_at) FILTER (outcome = 'ok') AS last_ok_at
FROM audit
GROUP BY ALL

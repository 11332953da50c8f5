WITH
-- include: _responses.sql
SELECT feed, response_id, fetched_at, copies,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'request_failed'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> 'ARRAY' THEN 'not_a_list'
            WHEN json_array_length(document) = 0 THEN 'empty'
            WHEN EXISTS (FROM loaded l WHERE l.feed = r.feed AND l.response_id = r.response_id) THEN 'ok'
            ELSE 'bad_record' END AS outcome,
       CASE WHEN http_status = 200 AND json_type(document) = 'ARRAY'
            THEN json_array_length(document)::int END AS records
FROM responses r

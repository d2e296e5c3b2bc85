SELECT *,
       CASE WHEN http_status IS NULL THEN 'no_answer'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (document ->> '$.status') IS DISTINCT FROM 'OK' THEN 'bad_status'
            WHEN json_array_length(document, '$.results') > 0 THEN 'ok'
            ELSE 'empty' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)

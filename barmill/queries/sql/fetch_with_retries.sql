SELECT run_id, ticker, start_date, end_date, attempt::INTEGER AS attempts, response_id,
       CASE WHEN outcome = 'ok' THEN 'ok' WHEN outcome IN ('bad_status', 'empty') THEN 'empty'
            ELSE 'error' END AS outcome,
       regexp_replace(error_text, 'apikey=\w+', 'apikey=***', 'g') AS error_text
FROM (
    SELECT *, row_number() OVER (request ORDER BY response_id) AS attempt,
           count(*) OVER request AS recorded
    FROM triaged_responses
    WINDOW request AS (PARTITION BY run_id, ticker, start_date, end_date)
)
WHERE attempt IN (3, recorded) OR (http_status <> 429 AND http_status < 500)
QUALIFY row_number() OVER (PARTITION BY run_id, ticker, start_date, end_date ORDER BY attempt) = 1

SELECT *,
       CASE WHEN files_failed > 0 THEN 'upload_error' WHEN files_written > 0 THEN 'ok'
            WHEN failed_calls > 0 THEN 'call_error' ELSE 'empty' END AS outcome
FROM (
    SELECT *,
           (SELECT count(DISTINCT regexp_extract(line_text, '(?s) - Staged [^ :]+: (.*)', 1))
            FROM run_logs l
            WHERE l.run_id = c.run_id
              AND regexp_extract(line_text, ' - Staged ([^ :]+): ', 1) = c.ticker) AS files_written,
           (SELECT count(DISTINCT regexp_extract(line_text, '(?s) - Upload error [^ :]+: (.*)', 1))
            FROM run_logs l
            WHERE l.run_id = c.run_id
              AND regexp_extract(line_text, ' - Upload error ([^ :]+): ', 1) = c.ticker
           ) AS files_failed
    FROM (
        SELECT run_id, ticker, count(*) AS n_calls,
               count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_calls
        FROM api_responses GROUP BY ALL
    ) c
)

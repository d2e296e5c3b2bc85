SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS n_calls,
       count(*) FILTER (http_status = 429) AS throttled_calls,
       count(*) FILTER (http_status IS NULL) AS unanswered_calls,
       count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors,
       avg(elapsed_ms) AS avg_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM api_responses
GROUP BY ALL

WITH logs AS (SELECT run_id, list(line_text ORDER BY line_no) AS lines FROM run_logs GROUP BY ALL)
SELECT run_id, exit_code, coalesce(len(lines), 0) AS n_lines,
       regexp_replace(
           coalesce(list_aggregate(lines[greatest(len(lines) - 19, 1):], 'string_agg', ' '), ''),
           'apikey=\w+', 'apikey=***', 'g'
       ) AS error_message,
       execution_time
FROM timed_runs LEFT JOIN logs USING (run_id)
WHERE exit_code IS DISTINCT FROM 0

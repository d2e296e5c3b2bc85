WITH logs AS (
    SELECT run_id, string_agg(line_text, chr(10) ORDER BY line_no) AS whole
    FROM run_logs GROUP BY ALL
)
SELECT run_id,
       coalesce(regexp_extract_all(whole, 'Total tickers analyzed: (\d+)', 1)[-1]::BIGINT, 0)
           AS total_tickers,
       coalesce(regexp_extract_all(whole, 'Successfully processed: (\d+)', 1)[-1]::BIGINT, 0)
           AS successful_tickers,
       coalesce(regexp_extract_all(whole, 'Failed: (\d+)', 1)[-1]::BIGINT, 0) AS failed_tickers,
       coalesce(regexp_extract_all(whole, 'from [0-9-]+ to [0-9-]+')[1], 'Unknown') AS date_range,
       if(total_tickers = 0, 0, 100 * successful_tickers / total_tickers) AS success_rate,
       execution_time
FROM timed_runs LEFT JOIN logs USING (run_id)
WHERE exit_code = 0

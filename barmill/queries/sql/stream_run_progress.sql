SELECT run_id, count(*) AS n_lines,
       count(*) FILTER (regexp_matches(line_text, ' - (ERROR|CRITICAL) - ')) AS error_lines,
       try_cast(arg_max(step.i, line_no) FILTER (step.t <> '') AS INTEGER) AS ticker_no,
       try_cast(arg_max(step.n, line_no) FILTER (step.t <> '') AS INTEGER) AS ticker_total,
       arg_max(step.t, line_no) FILTER (step.t <> '') AS current_ticker,
       bool_or(contains(line_text, 'Total tickers analyzed: ')) AS finished
FROM (
    SELECT *, regexp_extract(line_text, 'Processing ticker (\d+)/(\d+): ([^ ]+)$', ['i', 'n', 't'])
        AS step
    FROM run_logs
)
GROUP BY run_id

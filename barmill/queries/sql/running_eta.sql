WITH steps AS (
    SELECT run_id, line_no, logged_at, try_cast(step.i AS INTEGER) AS ticker_no,
           try_cast(step.n AS INTEGER) AS ticker_total, step.t AS ticker, run_end
    FROM (
        SELECT *, arg_max(logged_at, line_no) OVER (PARTITION BY run_id) AS run_end,
               regexp_extract(message, '(?s)^Processing ticker (\d+)/(\d+): (.+)$', ['i', 'n', 't'])
                   AS step
        FROM timed_lines WHERE logged_at IS NOT NULL
    )
    WHERE ticker_no BETWEEN 1 AND ticker_total
    QUALIFY row_number() OVER (PARTITION BY run_id, ticker_no ORDER BY line_no) = 1
), finished AS (
    SELECT *, epoch_ms(coalesce(lead(logged_at) OVER run, run_end)) AS finish,
           epoch_ms(first_value(logged_at) OVER run) AS run_start
    FROM steps WINDOW run AS (PARTITION BY run_id ORDER BY line_no)
)
SELECT run_id, ticker_no, ticker_total, ticker,
       (finish - epoch_ms(logged_at)) / 1000 AS ticker_seconds,
       (finish - run_start) / 1000 AS elapsed_seconds,
       100::DOUBLE * ticker_no / ticker_total AS percent_done,
       elapsed_seconds / ticker_no * (ticker_total - ticker_no) AS seconds_left
FROM finished

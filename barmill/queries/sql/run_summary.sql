SELECT run_id, count(ticker) AS tickers_due, count(*) FILTER (outcome = 'ok') AS tickers_succeeded,
       coalesce(sum(o.files_written), 0)::BIGINT AS files_written,
       100 * tickers_succeeded / nullif(tickers_due, 0) AS success_rate,
       coalesce(list(ticker ORDER BY ticker) FILTER (outcome <> 'ok'), []) AS failed_tickers,
       CASE WHEN tickers_due = 0 THEN 'idle' WHEN tickers_succeeded = tickers_due THEN 'all'
            WHEN tickers_succeeded > 0 THEN 'partial' ELSE 'none' END AS status
FROM ingest_runs LEFT JOIN run_ticker_outcomes o USING (run_id)
GROUP BY run_id

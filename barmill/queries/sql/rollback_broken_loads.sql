WITH graded AS (
    SELECT load_id, ticker, ohlc_date,
           CASE WHEN success IS NULL THEN 'unrecorded' WHEN NOT success THEN 'failed'
                WHEN load_id NOT IN (SELECT load_id FROM load_results WHERE load_status = 'LOADED')
                THEN 'no_ledger' END AS reason
    FROM daily_bars LEFT JOIN load_runs USING (load_id)
)
SELECT load_id, reason, count(*) AS rows_removed,
       count(DISTINCT (ticker, ohlc_date)) FILTER (NOT held) AS keys_lost
FROM (SELECT *, bool_or(reason IS NULL) OVER (PARTITION BY ticker, ohlc_date) AS held FROM graded)
WHERE reason IS NOT NULL
GROUP BY ALL

SELECT ticker, (row_number() OVER (ORDER BY ticker))::INT AS ticker_no, start_date, files_written,
       total_tickers, count(*) FILTER (files_written > 0) OVER () AS successful_tickers,
       count(*) FILTER (files_written = 0) OVER () AS failed_tickers,
       100 * successful_tickers / total_tickers AS success_rate,
       first(format('from {} to {}', start_date, end_date)) OVER (ORDER BY ticker) AS date_range
FROM (
    SELECT ticker, start_date, end_date,
           count(DISTINCT date_trunc('month', trade_date)) AS files_written,
           (SELECT count(*) FROM companies) AS total_tickers
    FROM planned_ranges LEFT JOIN (SELECT ticker, trade_date FROM due_bars) USING (ticker)
    WHERE start_date <= end_date
    GROUP BY ticker, start_date, end_date
)

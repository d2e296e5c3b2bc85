SELECT (SELECT count(*) FROM companies) AS tickers_analysed,
       (SELECT count(*) FROM planned_ranges WHERE start_date <= end_date) AS tickers_due,
       count(DISTINCT ticker) AS tickers_succeeded,
       count(DISTINCT (ticker, date_trunc('month', trade_date))) AS total_files,
       count(*) AS total_rows, if(count(*) > 0, 'PASSED', 'WARNING') AS overall_status,
       if(count(*) > 0, 0, 1) AS exit_code
FROM due_bars

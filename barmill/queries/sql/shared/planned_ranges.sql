SELECT ticker_symbol AS ticker, max(ohlc_date)::DATE AS last_stored,
       coalesce(max(ohlc_date)::DATE + 1, DATE '2023-09-14') AS start_date,
       DATE '2025-09-12' AS end_date
FROM companies LEFT JOIN daily_bars ON ticker = ticker_symbol
GROUP BY ticker_symbol

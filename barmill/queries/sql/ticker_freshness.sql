SELECT * EXCLUDE (listed),
       CASE WHEN NOT listed THEN 'not_in_universe' WHEN n_rows = 0 THEN 'no_data'
            WHEN days_behind = 0 THEN 'current' ELSE 'behind' END AS status
FROM (
    SELECT coalesce(ticker, ticker_symbol) AS ticker, coalesce(n_rows, 0) AS n_rows, first_date,
           last_date, ticker_symbol IS NOT NULL AS listed,
           CASE WHEN last_date IS NOT NULL THEN (
               SELECT count(*) FROM trading_days
               WHERE trade_date > last_date AND trade_date <= DATE '2025-09-12'
           ) END AS days_behind
    FROM companies FULL JOIN (
        SELECT ticker, count(*) AS n_rows, min(ohlc_date)::DATE AS first_date,
               max(ohlc_date)::DATE AS last_date
        FROM daily_bars GROUP BY ticker
    ) ON ticker = ticker_symbol
)

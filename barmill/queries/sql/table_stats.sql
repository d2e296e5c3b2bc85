SELECT ticker, count(*) AS row_count, (SELECT count(*) FROM daily_bars) AS total_rows,
       (SELECT count(DISTINCT ticker) FROM daily_bars) AS unique_tickers,
       (SELECT min(ohlc_date)::DATE FROM daily_bars) AS min_date,
       (SELECT max(ohlc_date)::DATE FROM daily_bars) AS max_date
FROM daily_bars
GROUP BY ticker
ORDER BY ticker
LIMIT 5

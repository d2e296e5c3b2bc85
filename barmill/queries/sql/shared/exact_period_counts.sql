SELECT period_key, count(*) AS n_rows, count(DISTINCT ticker) AS approx_tickers,
       count(DISTINCT (ticker, ohlc_date)) AS approx_bars
FROM (
    SELECT *, unnest([strftime(ohlc_date, '%Y-%m'), strftime(ohlc_date, '%Y'), 'all']) AS period_key
    FROM daily_bars
)
GROUP BY period_key

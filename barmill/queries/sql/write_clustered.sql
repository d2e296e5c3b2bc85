SELECT year(ohlc_date)::INTEGER AS bar_year, month(ohlc_date)::INTEGER AS bar_month,
       count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, min(ohlc_date)::DATE AS first_date,
       max(ohlc_date)::DATE AS last_date, sum(close_price)::DECIMAL(22, 4) AS close_sum
FROM daily_bars
GROUP BY ALL

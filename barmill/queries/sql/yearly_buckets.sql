SELECT ticker, year(ohlc_date)::INTEGER AS bar_year,
       concat(ticker, '_', year(ohlc_date), '.parquet') AS file_name, count(*) AS n_rows,
       min(ohlc_date)::DATE AS first_date, max(ohlc_date)::DATE AS last_date
FROM daily_bars
GROUP BY ALL

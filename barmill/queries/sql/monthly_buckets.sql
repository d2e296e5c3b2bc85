SELECT ticker, strftime(trade_date, '%Y-%m') AS month_key,
       concat(ticker, '_', min(trade_date), '_', max(trade_date), '.parquet') AS file_name,
       count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM due_bars
GROUP BY ticker, month_key

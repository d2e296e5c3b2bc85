SELECT concat(ticker, '_', min(trade_date), '_', max(trade_date), '.parquet') AS file_name, ticker,
       count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(close_price) AS close_sum
FROM due_bars
GROUP BY ticker, date_trunc('month', trade_date)

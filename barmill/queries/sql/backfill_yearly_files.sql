SELECT concat(ticker, '_', year(trade_date), '.parquet') AS file_name, ticker, count(*) AS n_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date, sum(close_price) AS close_sum
FROM newest_served JOIN companies ON ticker = ticker_symbol
WHERE trade_date BETWEEN DATE '2023-09-14' AND DATE '2025-09-13'
GROUP BY ALL

SELECT concat(ticker, '/', ticker, strftime(trade_date, '_%Y_%m.parquet')) AS file_name, ticker,
       count(*) AS n_rows, min(trade_date) AS first_date, max(trade_date) AS last_date,
       sum(close_price) AS close_sum
FROM answered_bars
WHERE start_date BETWEEN DATE '2024-01-01' AND DATE '2025-07-01' AND end_date = last_day(start_date)
GROUP BY ALL

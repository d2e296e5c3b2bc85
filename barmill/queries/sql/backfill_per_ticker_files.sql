SELECT ticker || '_2023_2025.parquet' AS file_name, ticker, count(*) AS n_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date, sum(close_price) AS close_sum,
       count(DISTINCT trade_date) AS n_days
FROM answered_bars
WHERE start_date BETWEEN DATE '2023-08-01' AND DATE '2025-08-01'
  AND end_date = least(last_day(start_date), DATE '2025-08-29')
GROUP BY ALL

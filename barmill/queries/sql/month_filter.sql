SELECT response_id, ticker, strftime(start_date, '%Y-%m') AS month_key, count(*) AS rows_fetched,
       count(*) FILTER (last_day(trade_date) = last_day(start_date)) AS rows_kept
FROM served_bars
WHERE trade_date IS NOT NULL AND last_day(start_date) = last_day(end_date)
GROUP BY ALL

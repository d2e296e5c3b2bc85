WITH requests AS (
    SELECT ticker_symbol AS ticker, make_date(2024, unnest(range(1, 13)), 1) AS month_start
    FROM companies
), counted AS (
    SELECT r.ticker, strftime(month_start, '%Y-%m') AS month_key, count(trade_date) AS rows_fetched,
           count(*) FILTER (trade_date BETWEEN start_date AND end_date) AS rows_kept
    FROM requests r LEFT JOIN answered_bars b
      ON b.ticker = r.ticker AND start_date = month_start AND end_date = last_day(month_start)
    GROUP BY ALL
)
SELECT *,
       if(rows_kept > 0, concat(ticker, '_', replace(month_key, '-', '_'), '.parquet'), NULL)
           AS file_name,
       min(rows_kept) OVER (PARTITION BY ticker) > 0 AS ticker_ok
FROM counted

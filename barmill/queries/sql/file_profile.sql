SELECT file_key, count(*) AS n_rows, first(ticker ORDER BY row_no) AS first_ticker,
       min(ohlc_date)::DATE AS min_date, max(ohlc_date)::DATE AS max_date,
       min(list_min(prices)) AS min_price, max(list_max(prices)) AS max_price,
       min(trading_volume) FILTER (NOT isnan(trading_volume)) AS min_volume,
       max(trading_volume) FILTER (NOT isnan(trading_volume)) AS max_volume
FROM (
    SELECT *,
           [p FOR p IN [open_price, high_price, low_price, close_price] IF NOT isnan(p)]
               AS prices
    FROM staged_bars
)
GROUP BY file_key

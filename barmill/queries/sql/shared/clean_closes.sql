SELECT ticker, ohlc_date::DATE AS trade_date,
       first(close_price ORDER BY load_id DESC, close_price DESC) AS close_price
FROM daily_bars
WHERE low_price > 0 AND close_price BETWEEN low_price AND high_price
GROUP BY ticker, trade_date

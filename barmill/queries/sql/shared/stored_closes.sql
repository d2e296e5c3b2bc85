SELECT ticker, ohlc_date::DATE AS trade_date,
       first(close_price ORDER BY load_id DESC, close_price DESC) AS stored_close
FROM daily_bars
GROUP BY ALL

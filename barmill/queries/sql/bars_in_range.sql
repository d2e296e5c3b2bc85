SELECT ticker, trade_date::TIMESTAMP AS ohlc_date, response_id, open_price, high_price, low_price,
       close_price, trading_volume, ohlc_timestamp
FROM due_bars

SELECT response_id, bar_no, ticker, trade_date::TIMESTAMP AS ohlc_date, open_price, high_price,
       low_price, close_price, trading_volume, ohlc_timestamp
FROM served_bars

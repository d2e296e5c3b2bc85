SELECT ticker, trade_date, response_id, open_price, high_price, low_price, close_price,
       trading_volume
FROM newest_served

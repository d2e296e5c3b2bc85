SELECT sector, strftime(ohlc_date, '%Y-%m') AS month_key,
       list(trading_volume ORDER BY trading_volume) AS volumes
FROM daily_bars JOIN companies ON ticker = ticker_symbol
GROUP BY ALL

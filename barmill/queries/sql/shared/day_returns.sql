SELECT ticker, trade_date,
       close_price::DOUBLE / lag(close_price::DOUBLE) OVER (PARTITION BY ticker ORDER BY trade_date)
           - 1 AS daily_return
FROM clean_closes
QUALIFY daily_return IS NOT NULL

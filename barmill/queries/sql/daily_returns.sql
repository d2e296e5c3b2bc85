SELECT *, lag(trade_date) OVER series AS previous_date,
       close_price::DOUBLE / lag(close_price) OVER series - 1 AS daily_return,
       ln(close_price::DOUBLE / lag(close_price) OVER series) AS log_return,
       close_price::DOUBLE / first_value(close_price) OVER series AS growth
FROM clean_closes
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)

SELECT ticker, trade_date,
       CASE WHEN row_number() OVER series >= 21
            THEN stddev_samp(daily_return) OVER (series ROWS 20 PRECEDING) * sqrt(252)
       END AS volatility_21,
       CASE WHEN row_number() OVER series >= 252
            THEN stddev_samp(daily_return) OVER (series ROWS 251 PRECEDING) * sqrt(252)
       END AS volatility_252
FROM day_returns
WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)

SELECT ticker, trade_date,
       list_reduce(closes, lambda previous, x: 2 / 13 * x + 11 / 13 * previous) AS ema_12,
       list_reduce(closes, lambda previous, x: 2 / 27 * x + 25 / 27 * previous) AS ema_26,
       sqrt(list_reduce(squares, lambda previous, x: 0.06 * x + 0.94 * previous)) AS ewma_volatility
FROM (
    SELECT ticker, trade_date, list(close_price::DOUBLE) OVER series AS closes,
           list(daily_return ** 2) FILTER (daily_return IS NOT NULL) OVER series AS squares
    FROM clean_closes LEFT JOIN day_returns USING (ticker, trade_date)
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
)

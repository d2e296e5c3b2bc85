SELECT ticker, count(*) FILTER (NOT replaces) AS keys_inserted,
       count(*) FILTER (replaces) AS keys_replaced, count(*) AS n_rows,
       sum(close_price)::DECIMAL(22, 4) AS close_sum
FROM (
    SELECT ticker, close_price,
           EXISTS (FROM daily_bars b WHERE b.ticker = s.ticker AND b.ohlc_date = s.ohlc_date)
               AS replaces
    FROM newest_staged s
    UNION ALL
    SELECT ticker, close_price, NULL
    FROM daily_bars ANTI JOIN newest_staged USING (ticker, ohlc_date)
)
GROUP BY ticker

SELECT ticker, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM (
    SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS stretch
    FROM missing_trading_days
    JOIN (SELECT *, row_number() OVER (ORDER BY trade_date) AS day_no FROM trading_days)
        USING (trade_date)
)
GROUP BY ticker, stretch

SELECT ticker, trade_date
FROM (
    SELECT ticker, min(ohlc_date)::DATE AS first_date, max(ohlc_date)::DATE AS last_date
    FROM daily_bars GROUP BY ticker
) JOIN trading_days ON trade_date BETWEEN first_date AND last_date
EXCEPT
SELECT ticker, ohlc_date::DATE FROM daily_bars

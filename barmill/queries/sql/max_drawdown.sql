WITH troughs AS (
    SELECT *, 1 - (close_price * 10000)::BIGINT / (peak * 10000)::BIGINT AS drawdown
    FROM (
        SELECT *, max(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS peak
        FROM clean_closes
    )
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY drawdown DESC, trade_date) = 1
)
SELECT t.ticker, drawdown AS max_drawdown,
       max(c.trade_date) FILTER (c.trade_date < t.trade_date) AS peak_date,
       if(drawdown > 0, t.trade_date, NULL) AS trough_date,
       min(c.trade_date) FILTER (c.trade_date > t.trade_date) AS recovery_date
FROM troughs t
LEFT JOIN clean_closes c ON c.ticker = t.ticker AND c.close_price >= if(drawdown > 0, peak, NULL)
GROUP BY t.ticker, drawdown, t.trade_date

WITH months AS (
    SELECT ticker, date_trunc('month', trade_date) AS m, stddev_samp(daily_return) AS volatility
    FROM day_returns GROUP BY ALL HAVING count(*) >= 10
)
SELECT a.ticker, strftime(a.m, '%Y-%m') AS month_key, a.volatility AS actual,
       b.volatility AS baseline
FROM months a JOIN months b ON a.ticker = b.ticker AND a.m = b.m + INTERVAL 1 MONTH
WHERE a.m >= DATE '2025-03-01'

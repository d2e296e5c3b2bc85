WITH month_closes AS (
    SELECT ticker, date_trunc('month', trade_date) AS month,
           arg_max(close_price, trade_date)::DOUBLE AS price
    FROM clean_closes GROUP BY ALL
), holdings AS (
    SELECT bought.ticker, strftime(bought.month + INTERVAL 1 MONTH, '%Y-%m') AS month_key,
           round(recent.price / distant.price, 10) AS momentum,
           coalesce(sold.price / bought.price - 1, 0) AS earned
    FROM month_closes bought
    JOIN month_closes recent
      ON recent.ticker = bought.ticker AND recent.month = bought.month - INTERVAL 1 MONTH
    JOIN month_closes distant
      ON distant.ticker = bought.ticker AND distant.month = bought.month - INTERVAL 12 MONTH
    LEFT JOIN month_closes sold
      ON sold.ticker = bought.ticker AND sold.month = bought.month + INTERVAL 1 MONTH
    WHERE month_key <= '2025-08'
), ranked AS (
    SELECT *, 5 * (row_number() OVER (months ORDER BY momentum, ticker) - 1)
              // count(*) OVER months + 1 AS fifth
    FROM holdings
    WINDOW months AS (PARTITION BY month_key)
)
SELECT month_key, fifth::INT AS quintile, count(*) AS n_tickers, avg(earned) AS mean_return,
       product(1 + avg(earned)) OVER (PARTITION BY fifth ORDER BY month_key) AS growth
FROM ranked
GROUP BY month_key, fifth

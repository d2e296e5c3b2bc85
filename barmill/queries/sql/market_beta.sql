SELECT ticker, count(*) AS n_returns,
       covar_samp(daily_return, market) / nullif(var_samp(market), 0) AS beta,
       nullif(corr(daily_return, market), 'NaN') AS correlation
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY trade_date) AS market FROM day_returns)
GROUP BY ticker
HAVING count(*) >= 60

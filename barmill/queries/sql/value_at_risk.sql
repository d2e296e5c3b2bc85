SELECT list_name, len(ordered) AS n_days, -ordered[(len(ordered) + 19) // 20] AS var_95,
       -list_avg(ordered[:(len(ordered) + 19) // 20]) AS shortfall_95
FROM (
    SELECT list_name, list(list_return ORDER BY list_return) AS ordered
    FROM (
        SELECT list_name, avg(daily_return) AS list_return
        FROM (SELECT DISTINCT * FROM ticker_lists) JOIN day_returns USING (ticker)
        GROUP BY list_name, trade_date
    )
    GROUP BY list_name
)
WHERE len(ordered) >= 60

SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector ORDER BY trade_date)
    AS index_level
FROM (
    SELECT sector, trade_date, count(*) AS n_members,
           count(*) FILTER (daily_return > 0) AS advancers,
           count(*) FILTER (daily_return < 0) AS decliners,
           sum(daily_return * market_cap_billions) / sum(market_cap_billions) AS sector_return
    FROM day_returns JOIN companies ON ticker = ticker_symbol
    WHERE sector IS NOT NULL AND market_cap_billions > 0
    GROUP BY sector, trade_date
)

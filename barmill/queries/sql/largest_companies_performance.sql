WITH leaders AS (
    SELECT ticker_symbol AS ticker, sector,
           row_number() OVER (PARTITION BY sector ORDER BY market_cap_billions DESC, ticker_symbol)
               ::INTEGER AS cap_rank
    FROM companies
    WHERE sector IS NOT NULL AND market_cap_billions IS NOT NULL
    QUALIFY cap_rank <= 10
)
SELECT ticker, sector, cap_rank, arg_max(close_price, trade_date) AS last_close,
       arg_max(close_price, trade_date)::DOUBLE
           / arg_max(close_price, trade_date) FILTER (trade_date <= DATE '2024-09-12') - 1
           AS year_return,
       max(close_price) FILTER (trade_date > DATE '2024-09-12') AS year_high,
       min(close_price) FILTER (trade_date > DATE '2024-09-12') AS year_low
FROM leaders LEFT JOIN (FROM clean_closes WHERE trade_date <= DATE '2025-09-12') USING (ticker)
GROUP BY ticker, sector, cap_rank

SELECT grid.ticker, grid.trade_date, close_price, known.trade_date AS price_date,
       (SELECT count(*) FROM trading_days d
        WHERE d.trade_date > known.trade_date AND d.trade_date <= grid.trade_date) AS stale_days
FROM (
    SELECT ticker_symbol AS ticker, trade_date FROM companies, trading_days
    WHERE trade_date <= DATE '2025-09-12'
) grid
ASOF JOIN clean_closes known ON known.ticker = grid.ticker AND known.trade_date <= grid.trade_date

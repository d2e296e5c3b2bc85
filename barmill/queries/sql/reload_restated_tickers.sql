WITH restated AS (
    SELECT ticker
    FROM newest_served JOIN stored_closes USING (ticker, trade_date)
    WHERE stored_close > 0 AND close_price > 0
      AND stored_close::DOUBLE / close_price NOT BETWEEN 0.8 AND 1.25
    GROUP BY ticker HAVING count(*) >= 5
), stored_days AS (
    SELECT ticker, ohlc_date::DATE AS trade_date, count(*) AS copies, sum(close_price) AS old_sum
    FROM daily_bars JOIN restated USING (ticker) GROUP BY ALL
), fitting AS (
    SELECT ticker, trade_date, try_cast(close_price::VARCHAR AS DECIMAL(12, 4)) AS new_close
    FROM newest_served
    WHERE try_cast(COLUMNS('_price')::VARCHAR AS DECIMAL(12, 4)) IS NOT NULL
      AND try_cast(trading_volume AS BIGINT) IS NOT NULL
)
SELECT ticker, count(new_close) AS days_replaced, count(*) - count(new_close) AS days_open,
       sum(if(new_close IS NULL, copies, 1))::BIGINT AS n_rows,
       sum(coalesce(new_close, old_sum))::DECIMAL(22, 4) AS close_sum
FROM stored_days LEFT JOIN fitting USING (ticker, trade_date)
GROUP BY ticker

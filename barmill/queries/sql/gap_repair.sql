SELECT ticker, trade_date, response_id IS NOT NULL AS repaired, response_id,
       try_cast(close_price::VARCHAR AS DECIMAL(12, 4)) AS close_price
FROM missing_trading_days LEFT JOIN (
    FROM newest_served
    WHERE try_cast(COLUMNS('_price')::VARCHAR AS DECIMAL(12, 4)) IS NOT NULL
      AND try_cast(trading_volume AS BIGINT) IS NOT NULL
) USING (ticker, trade_date)

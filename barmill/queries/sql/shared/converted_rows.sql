SELECT file_key, row_no, ticker, ohlc_date, o AS open_price, h AS high_price, l AS low_price,
       c AS close_price, v AS trading_volume, ohlc_timestamp,
       CASE WHEN ticker IS NULL OR ohlc_date IS NULL OR ohlc_timestamp IS NULL
                 OR list_count(numbers) < 5 THEN 'null_value'
            WHEN length(ticker) > 10 THEN 'ticker_too_long'
            WHEN len([x FOR x IN numbers IF isfinite(x)]) < 5 THEN 'not_finite'
            WHEN list_count([o, h, l, c]) < 4 OR v IS NULL THEN 'overflow' END AS reject_reason
FROM (
    SELECT file_key, row_no, ticker, ohlc_date, ohlc_timestamp,
           [open_price, high_price, low_price, close_price, trading_volume] AS numbers,
           try_cast(open_price::VARCHAR AS DECIMAL(12, 4)) AS o,
           try_cast(high_price::VARCHAR AS DECIMAL(12, 4)) AS h,
           try_cast(low_price::VARCHAR AS DECIMAL(12, 4)) AS l,
           try_cast(close_price::VARCHAR AS DECIMAL(12, 4)) AS c,
           try_cast(try_cast(trading_volume::VARCHAR AS DECIMAL(38, 0)) AS BIGINT) AS v
    FROM staged_bars
)

SELECT file_key, row_no, ticker, [name FOR name IN [
    if(ticker IS NULL OR ohlc_date IS NULL OR ohlc_timestamp IS NULL
       OR list_count([o, h, l, c, v]) < 5, 'missing_value', NULL),
    if(o <= 0 OR h <= 0 OR l <= 0 OR c <= 0, 'price_not_positive', NULL),
    if(l > o OR l > c, 'low_too_high', NULL),
    if(h < o OR h < c, 'high_too_low', NULL),
    if(v < 0, 'negative_volume', NULL)
] IF name IS NOT NULL] AS broken_rules
FROM (
    SELECT *, if(isnan(open_price), NULL, open_price) AS o,
           if(isnan(high_price), NULL, high_price) AS h,
           if(isnan(low_price), NULL, low_price) AS l,
           if(isnan(close_price), NULL, close_price) AS c,
           if(isnan(trading_volume), NULL, trading_volume) AS v
    FROM staged_bars
)
WHERE len(broken_rules) > 0

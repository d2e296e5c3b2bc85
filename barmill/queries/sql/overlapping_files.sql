WITH days AS (
    SELECT ticker, ohlc_date, count(DISTINCT file_key) > 1 AS is_shared,
           count(DISTINCT close_price) FILTER (NOT isnan(close_price)) > 1 AS conflicting
    FROM staged_bars GROUP BY ticker, ohlc_date
)
SELECT file_key, count(*) AS n_keys, count(*) FILTER (is_shared) AS shared_keys,
       count(*) FILTER (is_shared AND conflicting) AS conflicting_keys,
       bool_and(is_shared) AS fully_covered
FROM (SELECT DISTINCT file_key, ticker, ohlc_date FROM staged_bars)
JOIN days USING (ticker, ohlc_date)
GROUP BY file_key
HAVING bool_or(is_shared)

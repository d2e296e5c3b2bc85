SELECT list_name, count(ticker) AS n_expected, count(ticker_symbol) AS n_found,
       coalesce(
           list(ticker ORDER BY ticker) FILTER (ticker IS NOT NULL AND ticker_symbol IS NULL), []
       ) AS missing_tickers
FROM (SELECT DISTINCT * FROM ticker_lists) LEFT JOIN companies ON ticker = ticker_symbol
GROUP BY list_name

SELECT ticker, avg((high_price - low_price) / close_price) AS range_ratio,
       ln(1 + avg(greatest(trading_volume, 0))) AS log_volume, ln(avg(close_price)) AS log_price
FROM clean_days
GROUP BY ticker
HAVING count(*) >= 60

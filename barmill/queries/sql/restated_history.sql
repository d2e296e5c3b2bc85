SELECT ticker, count(*) AS days_compared, count(*) FILTER (restated) AS days_restated,
       min(trade_date) FILTER (restated) AS first_date,
       max(trade_date) FILTER (restated) AS last_date,
       median(ratio) FILTER (restated) AS median_ratio
FROM (
    SELECT *, stored_close::DOUBLE / close_price AS ratio, ratio > 1.25 OR ratio < 0.8 AS restated
    FROM newest_served JOIN stored_closes USING (ticker, trade_date)
    WHERE stored_close > 0 AND close_price > 0
)
GROUP BY ticker
HAVING days_restated >= 5

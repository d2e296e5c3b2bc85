SELECT ticker, count(*) FILTER (agree) AS matching,
       count(*) FILTER (response_id IS NOT NULL AND stored_close IS NOT NULL AND agree IS NOT TRUE)
           AS differing,
       count(*) FILTER (stored_close IS NULL) AS source_only,
       count(*) FILTER (response_id IS NULL) AS table_only
FROM (
    SELECT *, abs(try_cast(close_price::VARCHAR AS DECIMAL(36, 20)) - stored_close) <= 0.00005
        AS agree
    FROM newest_served FULL JOIN stored_closes USING (ticker, trade_date)
)
GROUP BY ticker

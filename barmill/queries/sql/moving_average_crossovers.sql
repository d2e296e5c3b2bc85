SELECT ticker, trade_date, if(4 * sum_50 > sum_200, 'up', 'down') AS direction,
       sum_50::DOUBLE / 50 AS average_50, sum_200::DOUBLE / 200 AS average_200
FROM (
    SELECT *, sum(close_price) OVER (series ROWS 49 PRECEDING) AS sum_50,
           sum(close_price) OVER (series ROWS 199 PRECEDING) AS sum_200
    FROM clean_closes
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY row_number() OVER series >= 200
)
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY trade_date)

SELECT ticker, count(*) AS n_days, avg(high_price - low_price) AS avg_range,
       avg(trading_volume) AS avg_volume
FROM (
    FROM daily_bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, ohlc_date::DATE
        ORDER BY load_id DESC, ohlc_date DESC, open_price DESC, high_price DESC, low_price DESC,
                 close_price DESC, trading_volume DESC
    ) = 1
)
GROUP BY ticker

SELECT *, ohlc_date::DATE AS trade_date
FROM daily_bars
WHERE low_price > 0 AND close_price BETWEEN low_price AND high_price
QUALIFY row_number() OVER (
    PARTITION BY ticker, ohlc_date::DATE
    ORDER BY load_id DESC, ohlc_date DESC, open_price DESC, high_price DESC, low_price DESC,
             close_price DESC, trading_volume DESC
) = 1

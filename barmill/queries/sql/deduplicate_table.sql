SELECT *, count(*) OVER copies AS n_copies,
       count(DISTINCT (open_price, high_price, low_price, close_price, trading_volume)) OVER copies
           AS n_versions
FROM daily_bars
WINDOW copies AS (PARTITION BY ticker, ohlc_date)
QUALIFY row_number() OVER (
    copies ORDER BY load_id DESC, open_price DESC, high_price DESC, low_price DESC,
                    close_price DESC, trading_volume DESC, ohlc_timestamp DESC
) = 1

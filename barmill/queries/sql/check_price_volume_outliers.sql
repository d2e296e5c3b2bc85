WITH recent AS (
    SELECT *, list_sort(list(close_price::DECIMAL(30, 4)) OVER earlier) AS closes,
           list_sort(list(trading_volume::HUGEINT) OVER earlier) AS volumes
    FROM clean_days
    WINDOW earlier AS (
        PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
), medians AS (
    SELECT *, (closes[10] + closes[11]) * 0.5 AS c, (volumes[10] + volumes[11]) * 0.5 AS v
    FROM recent WHERE len(closes) = 20
)
SELECT ticker, trade_date, close_price, trading_volume, c::DOUBLE AS median_close,
       v::DOUBLE AS median_volume, abs(close_price - c) > c * 0.5 AS price_outlier,
       trading_volume > 10 * v AS volume_outlier
FROM medians
WHERE price_outlier OR volume_outlier

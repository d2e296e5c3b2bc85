WITH snapshots AS (
    SELECT ticker, ohlc_date::DATE AS trade_date, close_price, trading_volume, side
    FROM daily_bars JOIN load_runs USING (load_id)
    JOIN (VALUES ('old', TIMESTAMP '2025-08-16'), ('new', TIMESTAMP '2025-09-13 20:00:00'))
        moments (side, moment) ON loaded_at <= moment
    WHERE success
    QUALIFY row_number() OVER (
        PARTITION BY side, ticker, ohlc_date::DATE
        ORDER BY load_id DESC, close_price DESC, trading_volume DESC
    ) = 1
)
SELECT ticker, trade_date, if(o.side IS NULL, 'added', 'revised') AS change_kind,
       o.close_price AS old_close, n.close_price AS new_close,
       o.trading_volume AS old_volume, n.trading_volume AS new_volume
FROM (FROM snapshots WHERE side = 'new') n
LEFT JOIN (FROM snapshots WHERE side = 'old') o USING (ticker, trade_date)
WHERE o.side IS NULL OR o.close_price <> n.close_price OR o.trading_volume <> n.trading_volume

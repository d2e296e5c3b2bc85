SELECT *
FROM served_bars
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date ORDER BY response_id DESC, bar_no DESC
) = 1

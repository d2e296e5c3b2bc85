WITH loaded AS (
    SELECT ticker, max(trade_date) AS last_loaded, count(*) AS n_rows
    FROM due_bars
    WHERE length(ticker) <= 10
      AND try_cast(COLUMNS('_price')::VARCHAR AS DECIMAL(12, 4)) IS NOT NULL
      AND try_cast(trading_volume AS BIGINT) IS NOT NULL
    GROUP BY ticker
)
SELECT ticker, last_stored AS old_mark, coalesce(last_loaded, last_stored) AS new_mark,
       coalesce(n_rows, 0) AS rows_added
FROM planned_ranges LEFT JOIN loaded USING (ticker)

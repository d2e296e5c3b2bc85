WITH marks AS (
    SELECT response_id, last_stored, greatest(last_stored, max(max(trade_date)) OVER (
        PARTITION BY ticker ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS mark
    FROM served_bars
    LEFT JOIN (SELECT ticker, max(ohlc_date)::DATE AS last_stored FROM daily_bars GROUP BY ALL)
        USING (ticker)
    GROUP BY ticker, response_id, last_stored
), decided AS (
    SELECT *, (mark IS NULL OR trade_date > mark)
              AND bar_no = max(bar_no) OVER (PARTITION BY response_id, trade_date) AS appended
    FROM served_bars JOIN marks USING (response_id)
    WHERE trade_date IS NOT NULL
)
SELECT ticker, count(*) FILTER (appended) AS rows_appended,
       count(*) FILTER (NOT appended) AS rows_skipped,
       sum(close_price) FILTER (appended) AS close_sum,
       max(greatest(last_stored, trade_date)) AS final_mark
FROM decided
GROUP BY ticker

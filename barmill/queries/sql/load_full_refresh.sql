SELECT ticker, count(*) AS n_rows, min(ohlc_date)::DATE AS first_date,
       max(ohlc_date)::DATE AS last_date, sum(close_price)::DECIMAL(22, 4) AS close_sum
FROM (
    SELECT ticker, ohlc_date, close_price
    FROM converted_rows JOIN stage_objects USING (file_key)
    WHERE reject_reason IS NULL AND ends_with(file_key, '.parquet')
    UNION ALL
    SELECT ticker, ohlc_date, close_price FROM daily_bars WHERE NOT EXISTS (FROM stage_objects)
)
GROUP BY ticker

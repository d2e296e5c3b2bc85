SELECT *, call_no * 12.5::DOUBLE / 3600 AS hours_elapsed
FROM (
    SELECT ticker, strftime(month_start, '%Y-%m') AS month_key, month_start::DATE AS start_date,
           least(last_day(month_start), DATE '2025-08-29') AS end_date,
           row_number() OVER (ORDER BY ticker, month_start) AS call_no
    FROM (
        SELECT ticker_symbol AS ticker,
               unnest(generate_series(DATE '2023-08-01', DATE '2025-08-01', INTERVAL 1 MONTH))
                   AS month_start
        FROM companies
    )
)

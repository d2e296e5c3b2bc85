WITH requests AS (
    SELECT ticker_symbol AS ticker,
           unnest(generate_series(DATE '2024-01-01', DATE '2025-07-01', INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM companies
), states AS (
    SELECT ticker,
           concat(ticker, '/', ticker, strftime(month_start, '_%Y_%m.parquet'))
               IN (SELECT file_key FROM stage_objects WHERE size_bytes > 0) AS present,
           (SELECT count(*) FROM answered_bars b
            WHERE b.ticker = r.ticker AND start_date = month_start
              AND end_date = last_day(start_date)
              AND trade_date BETWEEN start_date AND end_date) AS n_bars
    FROM requests r
)
SELECT ticker, count(*) FILTER (present) AS months_present,
       count(*) FILTER (NOT present AND n_bars > 0) AS months_written,
       count(*) FILTER (NOT present AND n_bars = 0) AS months_open,
       sum(if(present, 0, n_bars))::BIGINT AS rows_written
FROM states
GROUP BY ticker

WITH present AS (
    SELECT ticker_symbol AS ticker, count(DISTINCT base) AS n_files
    FROM (SELECT regexp_extract(file_key, '[^/]*$') AS base FROM stage_objects)
    JOIN companies ON ticker_symbol = base[:-14]
    WHERE regexp_matches(base, '_\d{4}\.parquet$')
    GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(n_files), 0)::BIGINT AS files_present, count(*) AS tickers_present,
           (SELECT count(*) FROM companies) AS tickers_expected,
           coalesce(list(ticker || ':' || n_files ORDER BY ticker), []) AS listed
    FROM present
)
SELECT * EXCLUDE (listed), 3 * tickers_expected AS files_expected,
       100 * files_present / nullif(files_expected, 0) AS percent_done,
       15 * (tickers_expected - tickers_present) AS seconds_left,
       concat(nullif(seconds_left // 3600, 0) || 'h ', seconds_left // 60 % 60, 'm') AS time_left,
       listed[greatest(len(listed) - 9, 1):] AS latest_tickers
FROM totals

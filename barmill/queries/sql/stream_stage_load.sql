SELECT file_key, count(*) - count(reject_reason) AS rows_loaded,
       count(reject_reason) AS rows_rejected,
       coalesce(sum(close_price) FILTER (reject_reason IS NULL), 0)::DECIMAL(22, 4) AS close_sum,
       (max(ohlc_date) FILTER (reject_reason IS NULL))::DATE AS last_date
FROM converted_rows
GROUP BY file_key

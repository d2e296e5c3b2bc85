SELECT file_key, count(row_no) AS rows_parsed, count(row_no) - count(reject_reason) AS rows_loaded,
       count(reject_reason) AS errors_seen,
       if(count(row_no) > count(reject_reason), 'LOADED', 'LOAD_FAILED') AS load_status,
       coalesce(sum(close_price) FILTER (reject_reason IS NULL), 0)::DECIMAL(22, 4) AS close_sum
FROM stage_objects
ANTI JOIN (FROM load_results WHERE load_status = 'LOADED')
    USING (file_key, size_bytes, last_modified)
LEFT JOIN converted_rows USING (file_key)
WHERE ends_with(file_key, '.parquet')
GROUP BY file_key

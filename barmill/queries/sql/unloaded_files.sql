SELECT o.file_key, o.size_bytes, o.last_modified,
       count(*) FILTER (r.size_bytes = o.size_bytes AND r.last_modified = o.last_modified)
           AS failed_attempts,
       CASE WHEN failed_attempts > 0 THEN 'failed'
            WHEN bool_or(load_status = 'LOADED') THEN 'changed' ELSE 'new' END AS reason
FROM stage_objects o
ANTI JOIN (FROM load_results WHERE load_status = 'LOADED')
    USING (file_key, size_bytes, last_modified)
LEFT JOIN load_results r ON r.file_key = o.file_key
WHERE ends_with(o.file_key, '.parquet')
GROUP BY o.file_key, o.size_bytes, o.last_modified

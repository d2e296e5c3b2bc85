SELECT split_part(base, '_', 1) AS ticker, count(*) AS n_files,
       sum(size_bytes)::BIGINT AS total_bytes, count(*) FILTER (size_bytes = 0) AS empty_files,
       count(*) FILTER (last_modified > TIMESTAMP '2025-09-12 20:00:00') AS recent_files,
       count(*) FILTER (regexp_matches(base, '_2025[-_]09')) AS current_period_files,
       first(file_key ORDER BY last_modified DESC, file_key DESC) AS newest_key
FROM (SELECT *, regexp_extract(file_key, '[^/]*$') AS base FROM stage_objects)
WHERE contains(base, '_') AND ends_with(base, '.parquet')
GROUP BY ticker

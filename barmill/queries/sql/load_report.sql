SELECT load_id, load_mode, success, count(file_key) AS files_processed,
       count(*) FILTER (load_status <> 'LOADED') AS files_failed,
       coalesce(sum(r.rows_loaded), 0)::BIGINT AS rows_loaded,
       coalesce(sum(r.errors_seen), 0)::BIGINT AS errors_seen,
       if(execution_time_seconds > 0, coalesce(sum(r.rows_loaded), 0) / execution_time_seconds, 0)
           AS rows_per_second
FROM load_runs LEFT JOIN load_results r USING (load_id)
GROUP BY load_id, load_mode, success, execution_time_seconds

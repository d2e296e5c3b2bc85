WITH uploads AS (
    SELECT DISTINCT run_id, logged_at AS staged_at,
           regexp_extract(message, '(?s)^Staged [^ :]+: (.+)$', 1) AS file_key
    FROM timed_lines
    WHERE logged_at IS NOT NULL AND log_level = 'INFO' AND file_key <> ''
), spans AS (
    SELECT *, (
        SELECT min(later.staged_at) FROM uploads later
        WHERE later.file_key = u.file_key AND later.staged_at > u.staged_at
    ) AS replaced_at
    FROM uploads u
), takings AS (
    SELECT file_key AS taken_key, load_id, loaded_at
    FROM load_runs JOIN load_results USING (load_id)
    WHERE success AND trial_id IS NULL AND load_status = 'LOADED'
)
SELECT run_id, staged_at, file_key, load_id,
       date_diff('microsecond', staged_at, loaded_at) / 1e6 AS wait_seconds,
       CASE WHEN load_id IS NOT NULL THEN 'loaded'
            WHEN replaced_at IS NOT NULL THEN 'overwritten'
            WHEN file_key IN (SELECT file_key FROM stage_objects) THEN 'waiting'
            ELSE 'vanished' END AS fate
FROM spans LEFT JOIN takings
  ON taken_key = file_key AND loaded_at >= staged_at
 AND loaded_at < coalesce(replaced_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY run_id, staged_at, file_key ORDER BY loaded_at, load_id) = 1

WITH fitted AS (
    SELECT load_mode, count(*) AS n_loads,
           if(min(n) < max(n), regr_intercept(execution_time_seconds, n), NULL) AS base_seconds,
           if(min(n) < max(n), regr_slope(execution_time_seconds, n), NULL) AS seconds_per_file
    FROM load_runs
    JOIN (SELECT load_id, count(*) AS n FROM load_results GROUP BY ALL) USING (load_id)
    WHERE success AND vectorized AND execution_time_seconds > 0
    GROUP BY load_mode
)
SELECT *, base_seconds + 1000 * seconds_per_file AS seconds_at_1000,
       (SELECT (b.base_seconds - a.base_seconds)
               / nullif(a.seconds_per_file - b.seconds_per_file, 0)
        FROM fitted a JOIN fitted b
          ON a.load_mode = 'FULL_INGEST' AND b.load_mode = 'ADD_FILES_COPY'
       ) AS break_even_files
FROM fitted

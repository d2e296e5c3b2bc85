WITH trials AS (
    SELECT *, execution_time_seconds AS s, min(execution_time_seconds) OVER trial AS f,
           row_number() OVER (trial ORDER BY execution_time_seconds, load_id) = 1 AS is_fastest,
           (SELECT arg_min(execution_time_seconds, load_id) FROM load_runs other
            WHERE other.trial_id = l.trial_id AND other.load_mode = l.load_mode
              AND NOT other.vectorized) AS b
    FROM load_runs l
    WHERE trial_id IS NOT NULL
    WINDOW trial AS (PARTITION BY trial_id)
    QUALIFY count(*) OVER trial > 1 AND bool_and(success) OVER trial
)
SELECT load_id, trial_id, load_mode, vectorized, s AS load_seconds, is_fastest,
       s - f AS seconds_behind, if(f > 0, 100 * (f - s) / f, 0) AS percent_vs_fastest,
       CASE WHEN b > 0 THEN 100 * (b - s) / b WHEN b <= 0 THEN 0 END AS percent_vs_base
FROM trials

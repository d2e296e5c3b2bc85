WITH attempts AS (
    SELECT ticker, run_id, started_at, bool_or(outcome = 'ok') AS good,
           row_number() OVER (PARTITION BY ticker ORDER BY started_at, run_id) AS run_no
    FROM triaged_responses JOIN ingest_runs USING (run_id)
    WHERE job_name = 'incremental'
    GROUP BY ticker, run_id, started_at
)
SELECT ticker, count(*) AS n_runs, count(*) FILTER (NOT good) AS failed_runs,
       max(streak) AS longest_streak, arg_max(streak, run_no) AS current_streak,
       max(started_at) FILTER (good) AS last_good_at
FROM (
    SELECT *, run_no - max(if(good, run_no, 0)) OVER (PARTITION BY ticker ORDER BY run_no) AS streak
    FROM attempts
)
GROUP BY ticker
HAVING failed_runs > 0

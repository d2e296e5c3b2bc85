SELECT *, printf('%02d:%02d:%02d', lasted // 3600, lasted // 60 % 60, lasted % 60) AS execution_time
FROM (
    SELECT *, CASE WHEN ended_at >= started_at
                   THEN (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 END AS lasted
    FROM ingest_runs
)

SELECT run_id, run_date, fetch_end, backfill_start, count(response_id) AS n_calls,
       count(*) FILTER (end_date > fetch_end) AS calls_past_end,
       count(*) FILTER (start_date < backfill_start) AS calls_before_start
FROM (
    SELECT run_id, started_at::DATE AS run_date,
           run_date - if(isodow(run_date) = 7, 2, 1) AS fetch_end, run_date - 730 AS backfill_start
    FROM ingest_runs
) LEFT JOIN api_responses USING (run_id)
GROUP BY ALL

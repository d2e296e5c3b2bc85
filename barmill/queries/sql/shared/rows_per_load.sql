SELECT load_id,
       (SELECT coalesce(sum(rows_loaded), 0)::BIGINT
        FROM load_results r WHERE r.load_id = l.load_id)
           AS reported_rows,
       (SELECT count(*) FROM daily_bars b WHERE b.load_id = l.load_id) AS stored_rows
FROM (
    SELECT load_id FROM load_runs UNION SELECT load_id FROM load_results
    UNION SELECT load_id FROM daily_bars
    EXCEPT SELECT load_id FROM load_runs WHERE trial_id IS NOT NULL
) l

SELECT * FROM daily_bars
WHERE load_id IN (
    SELECT load_id FROM load_runs WHERE success AND loaded_at <= TIMESTAMP '2025-08-16'
)

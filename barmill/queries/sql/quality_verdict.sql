WITH counted (check_name, severity, findings) AS (
    SELECT 'contents', 1, (count(*) = 0)::BIGINT FROM stage_objects
    UNION ALL
    SELECT 'freshness', 1, (count(*) = 0)::BIGINT FROM stage_objects
    WHERE last_modified > TIMESTAMP '2025-09-12 20:00:00'
    UNION ALL
    SELECT 'bar_rules', 1, count(*) FROM rule_violations
    UNION ALL
    SELECT 'table_types', 1, count(reject_reason) FROM converted_rows
    UNION ALL
    SELECT 'date_continuity', 1, count(*) FROM missing_trading_days
    UNION ALL
    SELECT 'unique_days', 1, count(*)
    FROM (SELECT 1 FROM daily_bars GROUP BY ticker, ohlc_date HAVING count(*) > 1)
    UNION ALL
    SELECT 'load_counts', 2, count(*) FROM rows_per_load WHERE stored_rows <> reported_rows
), verdict AS (
    SELECT *, max(if(findings > 0, severity, 0)) OVER () AS exit_code FROM counted
)
SELECT check_name, ['PASSED', 'WARNING', 'FAILED'][if(findings > 0, severity, 0) + 1] AS status,
       findings, ['PASSED', 'WARNING', 'FAILED'][exit_code + 1] AS overall_status, exit_code
FROM verdict

SELECT run_id, line_no, logged_at IS NOT NULL AS parsed,
       last_value(l.logged_at IGNORE NULLS) OVER earlier AS logged_at,
       last_value(if(l.logged_at IS NULL, NULL, l.log_level) IGNORE NULLS) OVER earlier
           AS log_level,
       regexp_replace(
           if(l.logged_at IS NULL, line_text, l.message), 'apikey=\w+', 'apikey=***', 'g'
       ) AS message
FROM timed_lines l
WINDOW earlier AS (PARTITION BY run_id ORDER BY line_no)

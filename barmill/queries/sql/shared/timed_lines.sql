SELECT run_id, line_no, line_text, try_strptime(part.stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
       part.log_level, part.message
FROM (
    SELECT *, regexp_extract(
        line_text, '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - ([A-Z]+) - (.*)$',
        ['stamp', 'log_level', 'message']
    ) AS part
    FROM run_logs
)

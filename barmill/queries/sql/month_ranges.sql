SELECT ticker, strftime(due_day, '%Y-%m') AS month_key,
       min(due_day)::DATE AS start_date, max(due_day)::DATE AS end_date
FROM (
    SELECT ticker, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS due_day
    FROM planned_ranges
)
GROUP BY ALL

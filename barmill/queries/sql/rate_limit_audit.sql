SELECT run_id, count(*) AS n_calls, count(*) FILTER (http_status = 429) AS throttled_calls,
       count(*) FILTER (epoch_us(requested_at) - epoch_us(previous_at) < 12500000) AS early_calls,
       max(rate) AS peak_per_minute, count(*) FILTER (rate > 5) AS calls_over_quota
FROM (
    SELECT run_id, http_status, requested_at,
           lag(requested_at) OVER (PARTITION BY run_id ORDER BY requested_at, response_id)
               AS previous_at,
           count(*) OVER (
               PARTITION BY run_id ORDER BY epoch_us(requested_at) RANGE 59999999 PRECEDING
           ) AS rate
    FROM api_responses
)
GROUP BY run_id

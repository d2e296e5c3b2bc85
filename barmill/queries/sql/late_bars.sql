SELECT f.ticker, trade_date, first_response_id, count(*) AS times_missed,
       (served_on - trade_date)::INTEGER AS days_late
FROM (
    SELECT ticker, trade_date, min(response_id) AS first_response_id,
           arg_min(requested_at, response_id)::DATE AS served_on
    FROM served_bars GROUP BY ticker, trade_date
) f
JOIN triaged_responses r ON r.ticker = f.ticker AND r.response_id < first_response_id
WHERE r.outcome = 'ok' AND trade_date BETWEEN r.start_date AND r.end_date
GROUP BY ALL

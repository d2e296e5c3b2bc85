SELECT *
FROM served_bars
WHERE trade_date IS NOT NULL
  AND ticker IN (SELECT ticker_symbol FROM companies)
  AND day(start_date) = 1
  AND response_id IN (
      SELECT max(response_id) FROM triaged_responses
      WHERE outcome = 'ok' GROUP BY ticker, start_date, end_date
  )

SELECT * EXCLUDE (file_key, row_no, reject_reason)
FROM newest_staged ANTI JOIN daily_bars USING (ticker, ohlc_date)

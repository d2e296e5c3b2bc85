SELECT ticker, max(ohlc_date)::DATE AS last_stored FROM daily_bars GROUP BY ticker

SELECT * FROM run_ticker_outcomes

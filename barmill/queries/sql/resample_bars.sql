SELECT ticker, period_kind, date_trunc(period_kind, trade_date)::DATE AS period_start,
       arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
       min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
       sum(trading_volume)::BIGINT AS trading_volume, count(*) AS n_days
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period_kind FROM clean_days)
GROUP BY ticker, period_kind, period_start

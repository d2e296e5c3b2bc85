SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       row_number() OVER (
           PARTITION BY trade_date, side ORDER BY abs(round(daily_return, 10)) DESC, ticker
       )::INTEGER AS mover_rank,
       ticker, daily_return
FROM day_returns
WHERE daily_return <> 0
QUALIFY mover_rank <= 10

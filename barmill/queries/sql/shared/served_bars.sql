SELECT response_id, (place - 1)::INTEGER AS bar_no, ticker, start_date, end_date, requested_at,
       timezone('America/New_York', timezone('UTC', epoch_ms(bar.t)))::DATE AS trade_date,
       bar.o AS open_price, bar.h AS high_price, bar.l AS low_price, bar.c AS close_price,
       bar.v AS trading_volume, epoch_ms(bar.t) AS ohlc_timestamp
FROM (
    SELECT * EXCLUDE (bars), unnest(bars) AS bar, generate_subscripts(bars, 1) AS place
    FROM (
        SELECT response_id, ticker, start_date, end_date, requested_at,
               from_json(
                   document -> '$.results',
                   '[{"t":"BIGINT","o":"DOUBLE","h":"DOUBLE",
                      "l":"DOUBLE","c":"DOUBLE","v":"DOUBLE"}]'
               ) AS bars
        FROM triaged_responses
        WHERE outcome = 'ok'
    )
)

SELECT file_key, column_name, count(x) AS n_values, avg(x) AS mean_value,
       stddev_samp(x) AS std_value, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (
    SELECT file_key, column_name, if(isfinite(number), number, NULL) AS x
    FROM staged_bars UNPIVOT INCLUDE NULLS (
        number FOR column_name IN (open_price, high_price, low_price, close_price, trading_volume)
    )
)
GROUP BY ALL

SELECT file_key, list_position, size_bytes, count(row_no) AS n_rows,
       min(ohlc_date)::DATE AS min_date, max(ohlc_date)::DATE AS max_date
FROM (
    SELECT *, row_number() OVER (ORDER BY file_key) - 1 AS list_position, count(*) OVER () AS n
    FROM stage_objects
    WHERE ends_with(file_key, '.parquet')
) LEFT JOIN staged_bars USING (file_key)
WHERE list_position IN (0, n // 2, n - 1)
GROUP BY ALL

SELECT * FROM staged_bars QUALIFY row_number() OVER (PARTITION BY file_key ORDER BY row_no) <= 5

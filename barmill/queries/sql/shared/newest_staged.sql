SELECT r.*
FROM converted_rows r JOIN stage_objects USING (file_key)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, ohlc_date ORDER BY last_modified DESC, file_key DESC, row_no DESC
) = 1

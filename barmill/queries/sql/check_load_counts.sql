SELECT *, stored_rows - reported_rows AS difference,
       if(stored_rows = reported_rows, 'PASSED', 'FAILED') AS status
FROM rows_per_load

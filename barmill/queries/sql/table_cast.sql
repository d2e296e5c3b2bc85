SELECT * FROM converted_rows

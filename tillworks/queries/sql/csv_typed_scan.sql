FROM csv_rows

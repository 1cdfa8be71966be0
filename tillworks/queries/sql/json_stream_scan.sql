SELECT user_id, product, price, city, "timestamp", file_name AS source_file FROM json_rows

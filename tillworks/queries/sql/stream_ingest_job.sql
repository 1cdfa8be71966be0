SELECT user_id, product, price, city, "timestamp" FROM json_rows

SELECT *, price * quantity AS total_amount FROM raw_transactions

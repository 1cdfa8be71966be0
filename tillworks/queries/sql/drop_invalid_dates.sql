SELECT transaction_id, customer_id, product, category, price, quantity,
       parsed_date AS transaction_date
FROM judged
WHERE source = 'raw' AND parsed_date IS NOT NULL

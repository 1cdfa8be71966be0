SELECT customer_id, avg(total_amount) AS avg_transaction_value FROM clean GROUP BY ALL

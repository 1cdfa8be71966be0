SELECT customer_id, count(*) AS row_count, avg(total_amount) AS avg_transaction_value,
       max(delivery_no) AS last_delivery
FROM merged
GROUP BY ALL

SELECT customer_id, transaction_id, transaction_date, row_number() OVER history AS order_no,
       order_value,
       (transaction_date - lag(transaction_date) OVER history)::INTEGER AS days_since_previous,
       sum(order_value) OVER history AS spend_to_date
FROM order_values
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id)

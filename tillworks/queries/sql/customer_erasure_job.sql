SELECT * EXCLUDE (erased) REPLACE (
           if(erased, NULL, transaction_id) AS transaction_id,
           if(erased, NULL, customer_id) AS customer_id
       )
FROM (
    SELECT *, max(transaction_date) OVER ()
                  - max(transaction_date) OVER (PARTITION BY customer_id) > 365 AS erased
    FROM clean
)

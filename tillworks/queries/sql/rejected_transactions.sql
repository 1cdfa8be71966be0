SELECT * EXCLUDE (source, delivery_no, parsed_date, reason, nth),
       if(nth > 1, 'duplicate', reason) AS reason
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id, customer_id, product, category, price, quantity,
                     transaction_date
    ) AS nth
    FROM judged
    WHERE source = 'raw'
)
WHERE nth > 1 OR reason IS NOT NULL

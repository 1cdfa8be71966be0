WITH members AS (
    SELECT dimension, name, min(coalesce(delivery_no, '-inf'::DOUBLE)) AS first_load,
           count(*) AS fact_rows, sum(total_amount) AS revenue
    FROM (
        SELECT unnest(['customer', 'product', 'category']) AS dimension,
               unnest([customer_id, product, category]) AS name, delivery_no, total_amount
        FROM merged
    )
    GROUP BY dimension, name
),
days AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
               ::DATE AS transaction_date
    FROM merged
)
SELECT dimension,
       if(name IS NULL, 0, count(name) OVER (PARTITION BY dimension ORDER BY first_load, name))
           AS member_key,
       name, fact_rows, revenue
FROM members
UNION ALL
SELECT 'date', strftime(transaction_date, '%Y%m%d')::BIGINT, transaction_date::VARCHAR,
       count(total_amount), coalesce(sum(total_amount), 0)
FROM days LEFT JOIN merged USING (transaction_date)
GROUP BY transaction_date

WITH names AS (
    SELECT ['transaction_id', 'customer_id', 'product', 'category', 'price', 'quantity',
            'transaction_date'] AS listed
),
counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (
        SELECT unnest(listed) AS column_name,
               unnest([transaction_id, customer_id, product, category,
                       if(price = 0, 0, price)::VARCHAR, quantity::VARCHAR,
                       transaction_date]) AS value
        FROM raw_transactions, names
    )
    GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (
           trim(value, ' ') = '' OR column_name = 'price' AND value LIKE '%nan'
       ), 0)::BIGINT AS blank_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
       (max(length(value)) FILTER (column_name NOT IN ('price', 'quantity')))::INTEGER AS max_length
FROM (SELECT unnest(listed) AS column_name FROM names) LEFT JOIN counted USING (column_name)
GROUP BY ALL

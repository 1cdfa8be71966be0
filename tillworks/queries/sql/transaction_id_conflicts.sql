SELECT transaction_id, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
       count(DISTINCT transaction_date) AS dates,
       count(DISTINCT product) FILTER (lines > 1) AS repeated_products,
       sum(total_amount) AS total_amount
FROM (SELECT *, count(*) OVER (PARTITION BY transaction_id, product) AS lines FROM clean)
GROUP BY ALL
HAVING customers > 1 OR dates > 1 OR repeated_products > 0

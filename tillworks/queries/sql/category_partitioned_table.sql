SELECT nullif(category, '') AS category, count(*) AS row_count,
       sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS total_revenue,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM clean
GROUP BY 1

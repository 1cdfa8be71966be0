WITH members AS (
    SELECT customer_id, date_trunc('month', min(transaction_date))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(total_amount) AS revenue
FROM clean JOIN members USING (customer_id)
GROUP BY 1, 2, 3

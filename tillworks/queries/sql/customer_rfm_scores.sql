SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM (
    SELECT customer_id,
           ((SELECT max(transaction_date) FROM clean) - max(transaction_date))::INTEGER
               AS recency_days,
           count(DISTINCT transaction_id) AS frequency, round(sum(total_amount), 2) AS spend
    FROM clean
    GROUP BY customer_id
)

SELECT category, transaction_date, sum(total_amount) AS revenue,
       sum(revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING) / 7 AS avg_7_days,
       sum(revenue) OVER days AS running_revenue
FROM clean
GROUP BY category, transaction_date
WINDOW days AS (PARTITION BY category ORDER BY transaction_date)

SELECT category, sum(total_amount) AS total_revenue FROM clean GROUP BY ALL

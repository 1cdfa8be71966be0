SELECT category, sum(total_amount) AS category_revenue FROM clean GROUP BY ALL ORDER BY 2 DESC, 1

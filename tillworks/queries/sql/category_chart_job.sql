SELECT row_number() OVER (ORDER BY round(sum(total_amount), 2) DESC, category) AS position,
       category, sum(total_amount) AS total_revenue
FROM clean
GROUP BY category

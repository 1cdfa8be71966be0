SELECT category, product, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount) AS total_revenue
FROM clean
WHERE category = (
    SELECT category FROM clean WHERE category != ''
    GROUP BY category ORDER BY round(sum(total_amount), 2) DESC, category LIMIT 1
)
GROUP BY ALL

SELECT 'category_revenue' AS output, category AS name, sum(total_amount) AS value
FROM clean GROUP BY ALL
UNION ALL (
    SELECT 'top_products', product, sum(quantity)::DOUBLE FROM clean
    GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 5
)
UNION ALL SELECT 'avg_transaction', customer_id, avg(total_amount) FROM clean GROUP BY ALL

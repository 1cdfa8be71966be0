SELECT 'total_revenue' AS kpi, NULL AS name, sum(total_amount) AS value FROM csv_clean
UNION ALL (
    SELECT 'top_products', product, sum(quantity)::DOUBLE FROM csv_clean
    GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 10
)
UNION ALL SELECT 'category_revenue', category, sum(total_amount) FROM csv_clean GROUP BY ALL
UNION ALL SELECT 'avg_transaction', customer_id, avg(total_amount) FROM csv_clean GROUP BY ALL

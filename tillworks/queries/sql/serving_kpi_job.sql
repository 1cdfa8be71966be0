WITH figures(kpi, name, value) AS (
    SELECT 'total_revenue', NULL, sum(total_amount) FROM clean
    UNION ALL SELECT 'top_products', product, sum(quantity)::DOUBLE FROM clean GROUP BY ALL
    UNION ALL SELECT 'category_revenue', category, sum(total_amount) FROM clean GROUP BY ALL
    UNION ALL SELECT 'avg_transaction', customer_id, avg(total_amount) FROM clean GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY kpi ORDER BY round(value, 2) DESC, name) AS place
    FROM figures
)
SELECT kpi, name, if(kpi IN ('top_products', 'category_revenue'), place, NULL) AS position, value
FROM ranked
WHERE kpi != 'top_products' OR place <= 10

WITH counts AS (
    SELECT (SELECT count(*) FROM csv_rows) AS raw_rows,
           (SELECT count(*) FROM csv_clean) AS clean_rows
)
SELECT 'category_revenue' AS output, category AS name, sum(total_amount) AS value
FROM csv_clean GROUP BY ALL
UNION ALL (
    SELECT 'top_products', product, sum(quantity)::DOUBLE FROM csv_clean
    GROUP BY ALL ORDER BY 3 DESC, 2 LIMIT 5
)
UNION ALL SELECT 'avg_transaction', customer_id, avg(total_amount) FROM csv_clean GROUP BY ALL
UNION ALL SELECT 'audit', unnest(['raw_count', 'clean_count', 'removed_count']),
                 unnest([raw_rows, clean_rows, raw_rows - clean_rows]) FROM counts

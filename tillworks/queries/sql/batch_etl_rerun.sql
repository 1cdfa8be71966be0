SELECT unnest(['clean', 'partitioned_by_category']) AS output,
       count(*) AS row_count, sum(total_amount) AS total
FROM delivered_clean
UNION ALL SELECT 'category_revenue', count(*), sum(v)
FROM (SELECT sum(total_amount) AS v FROM delivered_clean GROUP BY category)
UNION ALL SELECT 'top_products', count(*), sum(v)::DOUBLE
FROM (SELECT sum(quantity) AS v FROM delivered_clean GROUP BY product ORDER BY v DESC LIMIT 5)
UNION ALL SELECT 'avg_transaction', count(*), sum(v)
FROM (SELECT avg(total_amount) AS v FROM delivered_clean GROUP BY customer_id)

WITH figures(panel, name, value) AS (
    SELECT unnest(['total_transactions', 'total_revenue', 'avg_transaction', 'unique_cities']),
           NULL,
           unnest([count(*), coalesce(sum(amount), 0), avg(known_price), count(DISTINCT city)])
    FROM json_purchases
    UNION ALL
    SELECT 'city', city, sum(amount) FROM json_purchases WHERE city IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'product', product, sum(amount)
    FROM json_purchases WHERE product IS NOT NULL GROUP BY ALL
)
SELECT panel, row_number() OVER (PARTITION BY panel ORDER BY value DESC, name) AS position, name,
       value
FROM figures

WITH RECURSIVE threshold AS (
    SELECT greatest(5, ceil(count(DISTINCT transaction_id) / 5000)) FROM basket_items
),
grown(transaction_id, products) AS (
    SELECT transaction_id, [product] FROM basket_items
    UNION ALL
    SELECT transaction_id, list_append(products, product)
    FROM grown JOIN basket_items USING (transaction_id)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= (FROM threshold)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS baskets
FROM grown
WHERE len(products) > 1
GROUP BY ALL

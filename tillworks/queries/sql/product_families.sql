WITH RECURSIVE links AS (
    SELECT pair.product, other_product
    FROM basket_pairs pair
    JOIN basket_counts a ON a.product = pair.product
    JOIN basket_counts b ON b.product = pair.other_product
    WHERE shared_baskets >= 3 AND 20 * shared_baskets >= a.baskets + b.baskets - shared_baskets
),
reached(product, origin) AS (
    SELECT product, product FROM basket_counts
    UNION
    SELECT other_product, origin
    FROM reached JOIN links USING (product) WHERE origin < other_product
)
SELECT product, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product

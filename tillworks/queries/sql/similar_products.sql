WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS buyers
    FROM (SELECT DISTINCT customer_id, product FROM clean WHERE product IS NOT NULL)
    QUALIFY buyers >= 10
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_buyers,
       count(*) / (a.buyers + b.buyers - count(*)) AS similarity
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product < b.product
GROUP BY a.product, b.product, a.buyers, b.buyers
HAVING 5 * count(*) >= a.buyers + b.buyers - count(*)

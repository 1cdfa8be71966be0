SELECT clean.* EXCLUDE (total_amount), median_price, price / median_price AS price_ratio
FROM clean JOIN (
    SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM clean GROUP BY product HAVING count(*) >= 10
) USING (product)
WHERE price > 4 * median_price OR price < median_price / 4

SELECT category, count(*) AS row_count, count(DISTINCT product) AS products,
       sum(x * y) / sum(x * x) AS elasticity
FROM (
    SELECT category, product, ln(price) - avg(ln(price)) OVER filing AS x,
           ln(quantity) - avg(ln(quantity)) OVER filing AS y
    FROM clean
    WHERE product IS NOT NULL
    WINDOW filing AS (PARTITION BY category, product)
    QUALIFY min(price) OVER filing < max(price) OVER filing
)
GROUP BY ALL
HAVING count(*) >= 100

WITH RECURSIVE nodes AS (
    SELECT product, count(*) AS links, sum(shared_baskets) AS weight, count(*) OVER () AS n
    FROM basket_pairs
    GROUP BY product
),
scores(step, product, score) AS (
    SELECT 0, product, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, other_product, 0.15 / n + 0.85 * sum(score * shared_baskets / weight)
    FROM scores JOIN nodes USING (product) JOIN basket_pairs USING (product)
    WHERE step < 10
    GROUP BY step, other_product, n
)
SELECT product, links, score FROM nodes JOIN scores USING (product) WHERE step = 10

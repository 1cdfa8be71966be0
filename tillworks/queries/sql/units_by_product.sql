SELECT row_number() OVER (ORDER BY sum(quantity) DESC, product) AS position,
       product, sum(quantity)::BIGINT AS total_quantity
FROM clean
GROUP BY product

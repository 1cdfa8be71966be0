FROM product_revenue ORDER BY revenue DESC, product

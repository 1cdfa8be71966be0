FROM product_revenue

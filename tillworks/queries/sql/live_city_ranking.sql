FROM city_revenue ORDER BY revenue DESC, city

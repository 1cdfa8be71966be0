FROM city_revenue

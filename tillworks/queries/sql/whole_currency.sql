SELECT *, '$' || try_cast(trunc(revenue) AS BIGINT) AS label FROM city_revenue

SELECT product, sum(quantity)::BIGINT AS total_quantity FROM clean GROUP BY ALL

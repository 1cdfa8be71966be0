SELECT category, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity,
       sum(total_amount) AS total_revenue
FROM delivered_clean
GROUP BY ALL

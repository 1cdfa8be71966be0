SELECT (3 - bit_count(grouping(month, category, product)))::INTEGER AS level, month, category,
       product,
       sum(total_amount) AS revenue, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM clean)
GROUP BY ROLLUP (month, category, product)
HAVING count(*) > 0

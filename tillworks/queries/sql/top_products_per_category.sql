SELECT month, category,
       (row_number() OVER (
           PARTITION BY month, category ORDER BY sum(quantity) DESC, product
       ))::INTEGER AS position,
       product, sum(quantity)::BIGINT AS total_quantity, sum(total_amount) AS revenue
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM clean)
GROUP BY month, category, product
QUALIFY position <= 5

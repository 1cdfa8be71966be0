WITH sold AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month, [product] AS item,
           sum(quantity) AS units, sum(total_amount) AS amount, amount / units AS unit_price
    FROM clean
    GROUP BY 1, 2
),
earlier AS (SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM sold)
SELECT month, coalesce(sum(earlier.amount), 0) AS previous_revenue,
       coalesce(sum((sold.units - earlier.units) * earlier.unit_price), 0) AS volume_effect,
       coalesce(sum((sold.unit_price - earlier.unit_price) * sold.units), 0) AS price_effect,
       sum(if(earlier.units IS NULL, sold.amount, 0)) AS new_products,
       sum(if(sold.units IS NULL, -earlier.amount, 0)) AS lost_products,
       coalesce(sum(sold.amount), 0) AS revenue
FROM sold FULL JOIN earlier USING (month, item)
GROUP BY month
HAVING month <= (SELECT max(month) FROM sold)

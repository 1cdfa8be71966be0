SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS order_count,
       avg(order_value) AS mean_value,
       quantile_cont(order_value, 0.25) AS p25, quantile_cont(order_value, 0.50) AS p50,
       quantile_cont(order_value, 0.90) AS p90, quantile_cont(order_value, 0.99) AS p99
FROM order_values
GROUP BY ALL

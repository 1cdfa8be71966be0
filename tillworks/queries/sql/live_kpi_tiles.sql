SELECT *, '$' || try_cast(trunc(total_revenue) AS BIGINT) AS total_revenue_label,
       '$' || try_cast(trunc(avg_transaction) AS BIGINT) AS avg_transaction_label
FROM headline

SELECT delivery_no, transaction_date, category, count(*) AS added_rows,
       sum(sum(total_amount)) OVER (loads ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS revenue_before,
       sum(sum(total_amount)) OVER loads AS revenue_after
FROM merged
GROUP BY delivery_no, transaction_date, category
WINDOW loads AS (PARTITION BY transaction_date, category ORDER BY delivery_no NULLS FIRST)
QUALIFY delivery_no IS NOT NULL

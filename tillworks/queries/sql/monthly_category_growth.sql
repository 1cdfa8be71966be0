WITH monthly AS (
    SELECT category, date_trunc('month', transaction_date)::DATE AS month,
           sum(total_amount) AS revenue
    FROM clean
    GROUP BY ALL
)
SELECT this.*, this.revenue / sum(this.revenue) OVER (PARTITION BY this.month) AS share,
       this.revenue / m.revenue AS month_ratio, this.revenue / y.revenue AS year_ratio
FROM monthly this
LEFT JOIN monthly m
    ON m.category IS NOT DISTINCT FROM this.category AND m.month = this.month - INTERVAL 1 MONTH
LEFT JOIN monthly y
    ON y.category IS NOT DISTINCT FROM this.category AND y.month = this.month - INTERVAL 1 YEAR

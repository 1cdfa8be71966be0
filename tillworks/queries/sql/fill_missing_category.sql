SELECT coalesce(nullif(category, ''), usual) AS category, count(*) AS row_count,
       sum(total_amount) AS total_revenue,
       count(usual) FILTER (nullif(category, '') IS NULL) AS filled_rows,
       sum(if(nullif(category, '') IS NULL AND usual IS NOT NULL, total_amount, 0))
           AS filled_revenue
FROM clean LEFT JOIN usual_categories USING (product)
GROUP BY 1

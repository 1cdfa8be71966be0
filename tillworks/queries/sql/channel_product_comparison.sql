WITH sold AS (
    SELECT product, total_amount AS batch FROM clean
    UNION ALL BY NAME SELECT product, amount AS live FROM landed
)
SELECT product,
       CASE WHEN count(live) = 0 THEN 'batch' WHEN count(batch) = 0 THEN 'live' ELSE 'both' END
           AS seen_in,
       count(batch) AS batch_rows, coalesce(sum(batch), 0) AS batch_revenue,
       count(live) AS live_rows, coalesce(sum(live), 0) AS live_revenue,
       batch_revenue / nullif(sum(batch_revenue) OVER (), 0) AS batch_share,
       live_revenue / nullif(sum(live_revenue) OVER (), 0) AS live_share
FROM sold
WHERE product IS NOT NULL
GROUP BY product

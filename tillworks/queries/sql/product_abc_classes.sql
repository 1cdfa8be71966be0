WITH ranked AS (
    SELECT product, round(sum(total_amount) * 100) AS cents, row_number() OVER ranking AS position,
           sum(cents) OVER ranking AS so_far, sum(cents) OVER () AS total,
           coalesce(sum(cents) OVER (ranking ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
               AS earlier
    FROM clean
    GROUP BY product
    WINDOW ranking AS (ORDER BY cents DESC, product)
)
SELECT product, cents / 100 AS revenue, position, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN earlier * 100 < total * 80 THEN 'A'
            WHEN earlier * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked

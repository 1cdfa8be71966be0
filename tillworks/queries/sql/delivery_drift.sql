WITH mixes AS (
    SELECT delivery_no, category, count(*) AS n, count(reason) AS invalid,
           n / sum(n) OVER (PARTITION BY delivery_no) AS share
    FROM judged
    WHERE source != 'csv'
    GROUP BY delivery_no, category
),
usual AS (FROM mixes WHERE delivery_no IS NULL)
SELECT this.delivery_no, sum(this.n)::BIGINT AS row_count,
       sum(this.invalid) / sum(this.n) AS invalid_share,
       (SELECT sum(invalid) / sum(n) FROM usual) AS usual_invalid_share,
       1 - sum(least(this.share, coalesce(usual.share, 0))) AS category_shift
FROM mixes this LEFT JOIN usual ON usual.category IS NOT DISTINCT FROM this.category
WHERE this.delivery_no IS NOT NULL
GROUP BY this.delivery_no

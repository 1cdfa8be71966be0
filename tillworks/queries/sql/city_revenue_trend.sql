WITH filled AS (
    SELECT city, time_bucket(INTERVAL 10 MINUTE, event_time) AS bucket_start,
           count(*) AS purchases, sum(amount) AS revenue
    FROM timed
    WHERE city IS NOT NULL
    GROUP BY ALL
),
grid AS (
    SELECT city, unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 10 MINUTE))
                     AS bucket_start
    FROM filled
    GROUP BY city
)
SELECT city, bucket_start, coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN filled USING (city, bucket_start)

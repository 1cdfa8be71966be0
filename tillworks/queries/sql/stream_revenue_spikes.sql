SELECT city, time_bucket(INTERVAL 5 MINUTE, event_time) AS bucket_start,
       count(*) AS purchases, sum(amount) AS revenue,
       sum(revenue) OVER (
           PARTITION BY city ORDER BY bucket_start
           RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
       ) AS previous_hour
FROM timed
WHERE city IS NOT NULL
GROUP BY city, bucket_start
QUALIFY purchases >= 5 AND previous_hour > 0 AND revenue > previous_hour / 4

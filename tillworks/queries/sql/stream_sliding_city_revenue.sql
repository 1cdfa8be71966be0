SELECT city, time_bucket(INTERVAL 15 MINUTE, event_time) - back * INTERVAL 15 MINUTE
    AS window_start,
       count(*) AS purchases, sum(amount) AS revenue, avg(known_price) AS avg_transaction
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM timed WHERE city IS NOT NULL)
GROUP BY ALL

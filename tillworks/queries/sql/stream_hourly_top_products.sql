SELECT date_trunc('hour', event_time) AS hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY sum(amount) DESC, product))::INTEGER
           AS position,
       product, count(*) AS purchases, sum(amount) AS revenue
FROM timed
WHERE product IS NOT NULL
GROUP BY hour_start, product
QUALIFY position <= 10

SELECT user_id, count(*) AS purchases, sum(amount) AS revenue,
       min(event_time) AS first_time, max(event_time) AS last_time,
       first(city ORDER BY event_time DESC, city)
           FILTER (city IS NOT NULL AND event_time IS NOT NULL)
           AS last_city
FROM landed
WHERE user_id IS NOT NULL
GROUP BY ALL

SELECT event_time::DATE AS event_date, usual AS category, count(*) AS purchases,
       sum(amount) AS revenue
FROM landed LEFT JOIN usual_categories USING (product)
GROUP BY ALL

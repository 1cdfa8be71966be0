SELECT city, count(*) AS purchases, count(known_price) AS priced, sum(amount) AS revenue
FROM json_purchases
GROUP BY ALL

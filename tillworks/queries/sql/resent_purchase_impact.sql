SELECT event_time::DATE AS event_date, count(*) AS purchases,
       count(*) FILTER (nth > 1) AS resent_purchases, sum(amount) AS revenue,
       sum(if(nth > 1, amount, 0)) AS resent_revenue,
       max(date_diff('second', first_landed_at, landed_at)) AS longest_resend
FROM (
    SELECT *, row_number() OVER sendings AS nth, min(landed_at) OVER sendings AS first_landed_at
    FROM timed
    WINDOW sendings AS (PARTITION BY user_id, product, price, city, event_time ORDER BY landed_at)
)
GROUP BY ALL

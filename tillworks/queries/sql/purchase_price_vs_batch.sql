WITH live AS (
    SELECT product, event_time::DATE AS event_date, count(*) AS purchases, avg(price) AS live_price
    FROM timed
    WHERE product IS NOT NULL AND known_price > 0
    GROUP BY ALL
),
batch AS (
    SELECT product, transaction_date AS batch_date, sum(total_amount) / sum(quantity) AS batch_price
    FROM clean
    GROUP BY ALL
)
SELECT live.*, batch_date, batch_price
FROM live ASOF LEFT JOIN batch ON live.product = batch.product AND event_date > batch_date

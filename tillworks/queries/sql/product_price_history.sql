WITH daily AS (
    SELECT product, transaction_date AS valid_from, price, count(*) AS lines
    FROM clean
    WHERE product IS NOT NULL
    GROUP BY product, valid_from, price
    QUALIFY row_number() OVER (PARTITION BY product, valid_from ORDER BY count(*) DESC, price) = 1
),
medians AS (
    SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS median
    FROM clean
    GROUP BY product
),
trusted AS (
    FROM daily JOIN medians USING (product)
    WINDOW by_day AS (PARTITION BY product ORDER BY valid_from)
    QUALIFY lines > 1 OR price BETWEEN median / 4 AND median * 4
         OR price IN (lag(price) OVER by_day, lead(price) OVER by_day)
),
changes AS (
    FROM trusted
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product ORDER BY valid_from)
)
SELECT product, valid_from, lead(valid_from) OVER spells - 1 AS valid_to, price,
       price / lag(price) OVER spells - 1 AS change
FROM changes
WINDOW spells AS (PARTITION BY product ORDER BY valid_from)

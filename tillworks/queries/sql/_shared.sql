WITH csv_fields AS NOT MATERIALIZED (
    SELECT file_name, line,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1 AS is_header,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '\"', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|\\.)*"|[^,]*),', 1)] AS fields
    FROM transaction_csv_lines
    WHERE regexp_matches(line, '\S')
),
csv_rows AS NOT MATERIALIZED (
    SELECT fields[1] AS transaction_id, fields[2] AS customer_id, fields[3] AS product,
           fields[4] AS category,
           try_cast(
               regexp_extract(fields[5], '^([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN)$')
               AS DOUBLE
           ) AS price,
           try_cast(regexp_extract(fields[6], '^[+-]?\d+$') AS INTEGER) AS quantity,
           fields[7] AS transaction_date
    FROM csv_fields
    WHERE NOT is_header
),
judged AS NOT MATERIALIZED (
    SELECT *,
           try_cast(regexp_extract(transaction_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS parsed_date,
           CASE WHEN transaction_id IS NULL OR customer_id IS NULL OR price IS NULL
                     OR isnan(price) OR quantity IS NULL THEN 'missing_required'
                WHEN price <= 0 OR quantity <= 0 THEN 'not_positive'
                WHEN parsed_date IS NULL THEN 'bad_date' END AS reason
    FROM (
        SELECT *, 'raw' AS source FROM raw_transactions
        UNION ALL BY NAME SELECT *, 'delivery' AS source FROM transaction_deliveries
        UNION ALL BY NAME SELECT *, 'csv' AS source FROM csv_rows
    )
),
valid AS NOT MATERIALIZED (
    SELECT transaction_id, customer_id, product, category, price, quantity,
           parsed_date AS transaction_date, price * quantity AS total_amount, source, delivery_no
    FROM judged
    WHERE reason IS NULL
),
clean AS (SELECT DISTINCT * EXCLUDE (source, delivery_no) FROM valid WHERE source = 'raw'),
csv_clean AS (SELECT DISTINCT * EXCLUDE (source, delivery_no) FROM valid WHERE source = 'csv'),
delivered_clean AS (
    SELECT DISTINCT * EXCLUDE (source, delivery_no) FROM valid WHERE source = 'delivery'
),
merged AS (
    SELECT * EXCLUDE (source, delivery_no),
           if(bool_or(source = 'raw'), NULL, min(delivery_no)) AS delivery_no
    FROM valid
    WHERE source != 'csv'
    GROUP BY ALL
),
order_values AS (
    SELECT customer_id, transaction_id, transaction_date, sum(total_amount) AS order_value
    FROM clean
    GROUP BY ALL
),
usual_categories AS (
    SELECT product, category AS usual
    FROM clean
    WHERE category != ''
    GROUP BY product, category
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY count(*) DESC, category) = 1
),
basket_items AS (SELECT DISTINCT transaction_id, product FROM clean WHERE product IS NOT NULL),
basket_counts AS (SELECT product, count(*) AS baskets FROM basket_items GROUP BY ALL),
basket_pairs AS (
    SELECT a.product, b.product AS other_product, count(*) AS shared_baskets
    FROM basket_items a JOIN basket_items b USING (transaction_id)
    WHERE a.product != b.product
    GROUP BY ALL
),
json_rows AS NOT MATERIALIZED (
    SELECT if(json_type(doc, '$.user_id') LIKE '%INT', try_cast(doc ->> 'user_id' AS BIGINT), NULL)
               AS user_id,
           doc ->> 'product' AS product,
           if(json_type(doc, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'price' AS DOUBLE), NULL) AS price,
           doc ->> 'city' AS city, doc ->> 'timestamp' AS "timestamp",
           file_name, doc IS NOT NULL AS well_formed,
           regexp_matches(doc, '"price"\s*:\s*Infinity') AS spelled_infinite
    FROM (
        SELECT file_name, if(json_valid(line) AND ltrim(line) LIKE '{%', line, NULL) AS doc
        FROM purchase_json_lines
        WHERE regexp_matches(line, '\S')
    )
),
all_purchases AS NOT MATERIALIZED (
    SELECT *, if(isnan(price), NULL, price) AS known_price, coalesce(known_price, 0) AS amount,
           try_cast(
               regexp_extract("timestamp", '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$')
               AS TIMESTAMP
           ) AS event_time
    FROM (
        SELECT *, 'landed' AS source FROM landed_purchases
        UNION ALL BY NAME SELECT *, 'json' AS source FROM json_rows
    )
),
landed AS (FROM all_purchases WHERE source = 'landed'),
json_purchases AS (FROM all_purchases WHERE source = 'json'),
timed AS (FROM landed WHERE event_time IS NOT NULL),
headline AS (
    SELECT count(*) AS total_transactions, coalesce(sum(amount), 0) AS total_revenue,
           avg(known_price) AS avg_transaction, count(DISTINCT city) AS unique_cities
    FROM landed
),
city_revenue AS (
    SELECT city, sum(amount) AS revenue FROM landed WHERE city IS NOT NULL GROUP BY ALL
),
product_revenue AS (
    SELECT product, sum(amount) AS revenue FROM landed WHERE product IS NOT NULL GROUP BY ALL
),
buckets AS (
    SELECT time_bucket(INTERVAL 10 SECOND, event_time) AS bucket_start,
           count(*) AS purchases, sum(amount) AS revenue
    FROM timed
    GROUP BY ALL
),
trend AS (
    SELECT bucket_start, coalesce(revenue, 0) AS revenue
    FROM (
        SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 10 SECOND))
                   AS bucket_start
        FROM buckets
    ) LEFT JOIN buckets USING (bucket_start)
),
latest AS (
    SELECT user_id, product, known_price AS price, city, event_time,
           row_number() OVER (
               ORDER BY event_time DESC NULLS LAST, user_id, product, known_price, city
           ) AS position
    FROM landed
    QUALIFY position <= 30
),
panels AS (
    SELECT panel, position, user_id, product, city, event_time, value
    FROM (
        SELECT unnest(['total_transactions', 'total_revenue', 'avg_transaction', 'unique_cities'])
                   AS panel,
               1::BIGINT AS position,
               unnest([total_transactions, total_revenue, avg_transaction, unique_cities]) AS value
        FROM headline
        UNION ALL BY NAME
        SELECT 'city' AS panel, row_number() OVER (ORDER BY revenue DESC, city) AS position,
               city, revenue AS value
        FROM city_revenue
        UNION ALL BY NAME
        SELECT 'product' AS panel, row_number() OVER (ORDER BY revenue DESC, product) AS position,
               product, revenue AS value
        FROM product_revenue
        UNION ALL BY NAME
        SELECT 'trend' AS panel, row_number() OVER (ORDER BY bucket_start) AS position,
               bucket_start AS event_time, revenue AS value
        FROM trend
        UNION ALL BY NAME
        SELECT 'latest' AS panel, * EXCLUDE (price), price AS value FROM latest
    )
)

WITH misdated AS (
    SELECT DISTINCT transaction_id, customer_id, product, category, price, quantity,
           transaction_date,
           regexp_replace(
               trim(transaction_date, ' '), ' ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$', ''
           ) AS bare
    FROM judged
    WHERE source = 'raw' AND reason = 'bad_date'
),
repaired AS (
    SELECT * EXCLUDE (bare),
           if(regexp_full_match(bare, '\d{4}-\d\d?-\d\d?|\d{4}/\d\d?/\d\d?|\d\d?-\d\d?-\d{4}'),
              try_strptime(
                  replace(regexp_replace(bare, '^(\d\d?)-(\d\d?)-(\d{4})$', '\3-\2-\1'), '/', '-'),
                  '%Y-%m-%d'
              )::DATE, NULL) AS repaired_date
    FROM misdated
)
SELECT *,
       CASE WHEN repaired_date IS NULL THEN 'unrepairable'
            WHEN transaction_date > min(transaction_date) OVER same_line OR EXISTS (
                FROM clean c
                WHERE c.transaction_id = r.transaction_id AND c.customer_id = r.customer_id
                  AND c.product IS NOT DISTINCT FROM r.product
                  AND c.category IS NOT DISTINCT FROM r.category
                  AND c.price = r.price AND c.quantity = r.quantity
                  AND c.transaction_date = r.repaired_date
            ) THEN 'duplicate'
            ELSE 'recovered' END AS outcome
FROM repaired r
WINDOW same_line AS (
    PARTITION BY transaction_id, customer_id, product, category, price, quantity, repaired_date
)

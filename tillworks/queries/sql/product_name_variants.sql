WITH spellings AS (
    SELECT product, nfc_normalize(lower(regexp_replace(trim(product, ' '), ' +', ' ', 'g')))
        AS match_key,
           count(*) AS row_count, sum(quantity) AS units
    FROM clean
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT product, match_key,
       first(product) OVER (PARTITION BY match_key ORDER BY row_count DESC, product) AS usual_name,
       row_count, (sum(units) OVER (PARTITION BY match_key))::BIGINT AS merged_quantity
FROM spellings
QUALIFY count(*) OVER (PARTITION BY match_key) > 1

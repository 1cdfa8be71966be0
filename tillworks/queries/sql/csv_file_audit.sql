SELECT file_name,
       coalesce(bool_or(
           is_header
           AND line = 'transaction_id,customer_id,product,category,price,quantity,transaction_date'
       ), false) AS header_ok,
       count(*) FILTER (NOT is_header) AS data_lines,
       count(*) FILTER (NOT is_header AND len(fields) < 7) AS short_lines,
       count(*) FILTER (NOT is_header AND len(fields) > 7) AS long_lines,
       count(fields[5]) FILTER (NOT is_header AND try_cast(fields[5] AS DOUBLE) IS NULL)
           AS bad_prices,
       count(fields[6]) FILTER (
           NOT is_header AND try_cast(regexp_extract(fields[6], '^[+-]?\d+$') AS INTEGER) IS NULL
       ) AS bad_quantities
FROM (SELECT DISTINCT file_name FROM transaction_csv_lines) LEFT JOIN csv_fields USING (file_name)
GROUP BY ALL

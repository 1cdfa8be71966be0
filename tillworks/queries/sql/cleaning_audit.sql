SELECT count(*) AS raw_count, (SELECT count(*) FROM clean) AS clean_count,
       count(*) - (SELECT count(*) FROM clean) AS removed_count
FROM raw_transactions

SELECT *, count(*) AS copies FROM raw_transactions GROUP BY ALL

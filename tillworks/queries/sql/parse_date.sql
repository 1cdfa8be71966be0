SELECT transaction_date, count(*) AS copies, parsed_date
FROM judged WHERE source = 'raw' GROUP BY ALL

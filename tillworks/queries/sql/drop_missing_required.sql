SELECT * EXCLUDE (source, delivery_no, parsed_date, reason)
FROM judged
WHERE source = 'raw' AND reason IS DISTINCT FROM 'missing_required'

SELECT file_name,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN amount <= 0 OR spelled_infinite THEN 'bad_price'
            WHEN event_time IS NULL THEN 'bad_time'
            ELSE 'ok' END AS verdict,
       count(*) AS line_count
FROM json_purchases
GROUP BY ALL

SELECT "timestamp", count(*) AS copies, event_time FROM landed GROUP BY ALL

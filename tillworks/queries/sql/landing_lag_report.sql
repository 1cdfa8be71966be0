SELECT date_trunc('hour', landed_at) AS landed_hour, count(*) AS row_count,
       count(*) FILTER (lag IS NULL) AS untimed_rows, count(*) FILTER (lag < 0) AS early_rows,
       count(*) FILTER (lag > 60) AS late_rows,
       list(lag ORDER BY lag)[(count(lag) * 50 + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(count(lag) * 99 + 99) // 100] AS p99_lag, max(lag) AS max_lag
FROM (SELECT landed_at, date_diff('second', event_time, landed_at) AS lag FROM landed)
GROUP BY 1

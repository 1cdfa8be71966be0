SELECT *, date_diff('second', gap_start, gap_end) // 10 AS empty_buckets
FROM (
    SELECT lag(bucket_start) OVER (ORDER BY bucket_start) + INTERVAL 10 SECOND AS gap_start,
           bucket_start AS gap_end
    FROM buckets
)
WHERE empty_buckets >= 12

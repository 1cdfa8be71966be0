SELECT bucket_start, revenue FROM buckets

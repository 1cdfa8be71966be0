FROM buckets

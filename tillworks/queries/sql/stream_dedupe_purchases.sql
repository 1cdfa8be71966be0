SELECT DISTINCT * EXCLUDE (landed_at) FROM landed_purchases

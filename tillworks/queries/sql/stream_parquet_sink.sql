FROM landed_purchases

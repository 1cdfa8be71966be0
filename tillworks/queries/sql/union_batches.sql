FROM landed_purchases UNION ALL BY NAME FROM legacy_purchases

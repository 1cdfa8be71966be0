SELECT pair.*, shared_baskets / total AS support, shared_baskets / a.baskets AS confidence,
       confidence / (b.baskets / total) AS lift
FROM basket_pairs pair
JOIN basket_counts a ON a.product = pair.product
JOIN basket_counts b ON b.product = pair.other_product,
     (SELECT count(DISTINCT transaction_id) AS total FROM basket_items)
WHERE shared_baskets >= 3

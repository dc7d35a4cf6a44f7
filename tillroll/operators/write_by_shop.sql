SELECT shop, substr('Магазин_' || CAST(shop AS VARCHAR), 1, 31) AS shop_label, count(*) AS row_count
FROM enriched GROUP BY shop

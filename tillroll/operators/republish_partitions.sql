SELECT shop, count(*) AS row_count FROM enriched GROUP BY shop

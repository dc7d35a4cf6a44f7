SELECT * FROM enriched
WHERE shop = (SELECT shop FROM enriched GROUP BY shop ORDER BY count(*) DESC, shop LIMIT 1)

SELECT CAST(row_number() OVER (ORDER BY receipts DESC, promo_name NULLS FIRST) AS INTEGER) AS rank, promo_name, receipts
FROM (SELECT * FROM series ORDER BY receipts DESC, promo_name NULLS FIRST LIMIT 10)
ORDER BY rank

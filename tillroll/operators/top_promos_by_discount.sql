SELECT CAST(row_number() OVER (ORDER BY discount DESC, promo_name NULLS FIRST) AS INTEGER) AS rank, promo_name, discount
FROM (SELECT * FROM series ORDER BY discount DESC, promo_name NULLS FIRST LIMIT 10)
ORDER BY rank

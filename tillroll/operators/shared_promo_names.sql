-- Promotion names carried by more than one distinct promotion code.
SELECT promo_name, count(DISTINCT promo_code) AS codes, count(DISTINCT goods_code) AS items
FROM promo_dictionary
WHERE promo_name IS NOT NULL
GROUP BY promo_name
HAVING count(DISTINCT promo_code) > 1

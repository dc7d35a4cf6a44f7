-- Dictionary (goods_code, promo_code) pairs listed more than once.
SELECT goods_code, promo_code, count(*) AS row_count, count(DISTINCT promo_name) AS name_count
FROM promo_dictionary
GROUP BY goods_code, promo_code
HAVING count(*) > 1

SELECT promo_name, count(DISTINCT fiscal_doc) + max(CASE WHEN fiscal_doc IS NULL THEN 1 ELSE 0 END) AS receipts
FROM kept WHERE promo_name IS DISTINCT FROM 'Скидка по Билету Докупателя'
GROUP BY promo_name

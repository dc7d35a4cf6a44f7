SELECT promo_name, coalesce(sum(line_discount), 0) AS discount
FROM kept WHERE promo_name IS DISTINCT FROM 'Скидка по Билету Докупателя'
GROUP BY promo_name

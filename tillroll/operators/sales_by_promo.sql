SELECT promo_name, coalesce(sum(line_amount), 0) AS sales
FROM kept WHERE promo_name IS DISTINCT FROM 'Скидка по Билету Докупателя'
GROUP BY promo_name

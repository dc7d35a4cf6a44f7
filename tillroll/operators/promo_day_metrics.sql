SELECT oper_day, shop, promo_name, coalesce(sum(line_amount), 0) AS promo_sales,
       count(DISTINCT fiscal_doc) AS promo_receipts
FROM kept
WHERE oper_day IS NOT NULL AND shop IS NOT NULL AND promo_name IS NOT NULL
GROUP BY oper_day, shop, promo_name

SELECT oper_day, shop, goods_code,
       coalesce(sum(line_amount), 0) AS item_sales, count(DISTINCT fiscal_doc) AS item_receipts,
       coalesce(sum(line_discount), 0) AS item_discount, coalesce(sum(promo_qty), 0) AS item_qty
FROM kept
WHERE oper_day IS NOT NULL AND shop IS NOT NULL AND goods_code IS NOT NULL
GROUP BY oper_day, shop, goods_code

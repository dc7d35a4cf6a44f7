SELECT promo_name, count(DISTINCT goods_code) AS item_count, count(DISTINCT fiscal_doc) AS receipts,
       min(oper_day) AS first_day, max(oper_day) AS last_day
FROM kept WHERE promo_name IS NOT NULL AND oper_day IS NOT NULL
GROUP BY promo_name

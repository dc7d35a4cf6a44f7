SELECT oper_day, shop, till, receipt_total, receipt_discount, goods_code, line_qty, unit_price, line_discount,
       net_unit_price, line_amount, promo_code, item_sales, item_receipts, item_qty, promo_sales, promo_receipts,
       shop_sales, shop_receipts, discount_share, promo_share_of_shop, item_share_of_promo, avg_promo_price
FROM enriched_by_code WHERE promo_code IS NOT NULL AND promo_code <> '0'

SELECT strftime(oper_day, '%d-%m-%Y') AS oper_day, shop, coalesce(promo_name, 'Без акции') AS promo_name,
       coalesce(mechanic, 'Механика не указана') AS mechanic, fiscal_doc, receipt_total, goods_code,
       coalesce(goods_name, 'Товар без акции') AS goods_name, line_qty, unit_price, line_discount, net_unit_price,
       line_amount, item_sales, item_receipts, item_qty, promo_sales, promo_receipts, shop_sales, shop_receipts,
       discount_share, promo_share_of_shop, item_share_of_promo, avg_promo_price
FROM enriched

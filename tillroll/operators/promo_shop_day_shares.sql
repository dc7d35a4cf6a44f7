SELECT p.oper_day, p.shop, p.promo_name, p.promo_sales, p.promo_receipts,
       coalesce(s.shop_sales, 0) AS shop_sales, coalesce(s.shop_receipts, 0) AS shop_receipts,
       CASE WHEN coalesce(s.shop_sales, 0) > 0 THEN CAST(p.promo_sales AS DOUBLE) / CAST(s.shop_sales AS DOUBLE)
            ELSE 0.0 END AS share
FROM kept_promo_day p LEFT JOIN kept_shop_day s ON p.shop = s.shop AND p.oper_day = s.oper_day

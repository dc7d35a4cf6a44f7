SELECT goods_name, coalesce(sum(line_amount), 0) AS sales, coalesce(sum(promo_qty), 0) AS qty,
       round_even(CAST(avg(CAST(avg_promo_price AS DECIMAL(30,12))) AS DOUBLE) * 100, 0) / 100 AS avg_price,
       round_even(CAST(avg(CAST(discount_share AS DECIMAL(30,12))) AS DOUBLE) * 100, 0) / 100 AS avg_discount_share
FROM enriched
GROUP BY goods_name
ORDER BY goods_name NULLS FIRST

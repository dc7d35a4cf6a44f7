SELECT promo_code, goods_code, count(*) AS fact_rows, coalesce(sum(line_amount), 0) AS sales
FROM facts f
WHERE promo_code IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM promo_dictionary p
  WHERE p.goods_code IS NOT DISTINCT FROM f.goods_code AND p.promo_code IS NOT DISTINCT FROM f.promo_code)
GROUP BY promo_code, goods_code

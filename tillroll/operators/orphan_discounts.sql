SELECT d.*, EXISTS (
         SELECT 1 FROM receipt_lines l
         WHERE l.oper_day IS NOT DISTINCT FROM d.oper_day AND l.shop IS NOT DISTINCT FROM d.shop
           AND l.till IS NOT DISTINCT FROM d.till AND l.shift IS NOT DISTINCT FROM d.shift
           AND l.receipt_no IS NOT DISTINCT FROM d.receipt_no) AS receipt_found
FROM discount_lines d
WHERE NOT EXISTS (
  SELECT 1 FROM receipt_lines l
  WHERE l.oper_day IS NOT DISTINCT FROM d.oper_day AND l.shop IS NOT DISTINCT FROM d.shop
    AND l.till IS NOT DISTINCT FROM d.till AND l.shift IS NOT DISTINCT FROM d.shift
    AND l.receipt_no IS NOT DISTINCT FROM d.receipt_no AND l.goods_code IS NOT DISTINCT FROM d.goods_code
    AND l.line_no IS NOT DISTINCT FROM d.line_no)

-- Lines joined to every discount with an equal line key (NULL equal to NULL), then to the
-- dictionary on the exact (goods_code, promo_code) pair; 'kept' drops the cash-rounding name.
, joined AS (
  SELECT l.*, d.promo_code, d.promo_qty, d.advert_guid, d.card_number, d.advert_type, d.is_discount_purchase,
         d.discount_type, d.file_name AS discount_file, d.file_offset AS discount_offset, d.discount_index
  FROM receipt_lines l LEFT JOIN discount_lines d
    ON l.oper_day IS NOT DISTINCT FROM d.oper_day AND l.shop IS NOT DISTINCT FROM d.shop
   AND l.till IS NOT DISTINCT FROM d.till AND l.shift IS NOT DISTINCT FROM d.shift
   AND l.receipt_no IS NOT DISTINCT FROM d.receipt_no AND l.goods_code IS NOT DISTINCT FROM d.goods_code
   AND l.line_no IS NOT DISTINCT FROM d.line_no),
facts AS (
  SELECT j.*, p.mechanic, p.promo_name, p.goods_name
  FROM joined j LEFT JOIN promo_dictionary p
    ON j.goods_code IS NOT DISTINCT FROM p.goods_code AND j.promo_code IS NOT DISTINCT FROM p.promo_code),
kept AS (
  SELECT * FROM facts WHERE promo_name IS DISTINCT FROM 'Округление суммы чека до 0,50 руб наличный расчёт')

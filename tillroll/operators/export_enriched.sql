-- Enriched rows: day metrics per item, promotion and shop attached to every kept fact row,
-- numeric NULLs filled with 0, four ratios guarded by a positive denominator.
, kept_item_day AS (
  SELECT oper_day, shop, goods_code, coalesce(sum(line_amount), 0) AS item_sales, count(DISTINCT fiscal_doc) AS item_receipts,
         coalesce(sum(line_discount), 0) AS item_discount, coalesce(sum(promo_qty), 0) AS item_qty
  FROM kept WHERE oper_day IS NOT NULL AND shop IS NOT NULL AND goods_code IS NOT NULL GROUP BY oper_day, shop, goods_code),
kept_promo_day AS (
  SELECT oper_day, shop, promo_name, coalesce(sum(line_amount), 0) AS promo_sales, count(DISTINCT fiscal_doc) AS promo_receipts
  FROM kept WHERE oper_day IS NOT NULL AND shop IS NOT NULL AND promo_name IS NOT NULL GROUP BY oper_day, shop, promo_name),
kept_shop_day AS (
  SELECT shop, oper_day, coalesce(sum(receipt_total), 0) AS shop_sales, count(DISTINCT fiscal_doc) AS shop_receipts
  FROM (SELECT *, row_number() OVER (PARTITION BY fiscal_doc ORDER BY file_name NULLS FIRST, file_offset NULLS FIRST, position_index NULLS FIRST, discount_file NULLS FIRST, discount_offset NULLS FIRST, discount_index NULLS FIRST) AS rn FROM kept)
  WHERE rn = 1 AND shop IS NOT NULL AND oper_day IS NOT NULL GROUP BY shop, oper_day),
kept_shop_day_by_key AS (
  SELECT shop, oper_day, coalesce(sum(receipt_total), 0) AS shop_sales, count(*) AS shop_receipts
  FROM (SELECT *, row_number() OVER (PARTITION BY oper_day, shop, till, shift, receipt_no ORDER BY file_name NULLS FIRST, file_offset NULLS FIRST, position_index NULLS FIRST, discount_file NULLS FIRST, discount_offset NULLS FIRST, discount_index NULLS FIRST) AS rn FROM kept)
  WHERE rn = 1 AND shop IS NOT NULL AND oper_day IS NOT NULL GROUP BY shop, oper_day),
enriched AS (
  SELECT e.oper_day,
         coalesce(e.shop, 0) AS shop,
         coalesce(e.till, 0) AS till,
         coalesce(e.shift, 0) AS shift,
         coalesce(e.receipt_no, 0) AS receipt_no,
         e.fiscal_doc,
         coalesce(e.receipt_total, 0) AS receipt_total,
         coalesce(e.receipt_discount, 0) AS receipt_discount,
         coalesce(e.line_no, 0) AS line_no,
         coalesce(e.goods_code, 0) AS goods_code,
         coalesce(e.line_qty, 0) AS line_qty,
         coalesce(e.unit_price, 0) AS unit_price,
         coalesce(e.line_discount, 0) AS line_discount,
         coalesce(e.net_unit_price, 0) AS net_unit_price,
         coalesce(e.line_amount, 0) AS line_amount,
         coalesce(e.vat_rate, 0) AS vat_rate,
         coalesce(e.vat_amount, 0) AS vat_amount,
         e.bar_code,
         e.depart_number,
         e.date_commit,
         e.insert_type,
         e.file_name,
         coalesce(e.file_offset, 0) AS file_offset,
         coalesce(e.position_index, 0) AS position_index,
         e.promo_code,
         coalesce(e.promo_qty, 0) AS promo_qty,
         e.advert_guid,
         e.card_number,
         e.advert_type,
         e.is_discount_purchase,
         e.discount_type,
         e.discount_file,
         coalesce(e.discount_offset, 0) AS discount_offset,
         coalesce(e.discount_index, 0) AS discount_index,
         e.mechanic,
         e.promo_name,
         e.goods_name,
         coalesce(e.item_sales, 0) AS item_sales,
         coalesce(e.item_receipts, 0) AS item_receipts,
         coalesce(e.item_discount, 0) AS item_discount,
         coalesce(e.item_qty, 0) AS item_qty,
         coalesce(e.promo_sales, 0) AS promo_sales,
         coalesce(e.promo_receipts, 0) AS promo_receipts,
         coalesce(e.shop_sales, 0) AS shop_sales,
         coalesce(e.shop_receipts, 0) AS shop_receipts,
         CASE WHEN coalesce(e.item_sales, 0) > 0 THEN CAST(coalesce(e.item_discount, 0) AS DOUBLE) / CAST(e.item_sales AS DOUBLE) ELSE 0.0 END AS discount_share,
         CASE WHEN coalesce(e.shop_sales, 0) > 0 THEN CAST(coalesce(e.promo_sales, 0) AS DOUBLE) / CAST(e.shop_sales AS DOUBLE) ELSE 0.0 END AS promo_share_of_shop,
         CASE WHEN coalesce(e.promo_sales, 0) > 0 THEN CAST(coalesce(e.item_sales, 0) AS DOUBLE) / CAST(e.promo_sales AS DOUBLE) ELSE 0.0 END AS item_share_of_promo,
         CASE WHEN coalesce(e.item_qty, 0) > 0 THEN CAST(coalesce(e.item_sales, 0) AS DOUBLE) / CAST(e.item_qty AS DOUBLE) ELSE 0.0 END AS avg_promo_price
  FROM (SELECT k.*, i.item_sales, i.item_receipts, i.item_discount, i.item_qty, p.promo_sales, p.promo_receipts,
               s.shop_sales, s.shop_receipts
        FROM kept k
        LEFT JOIN kept_item_day i ON k.oper_day = i.oper_day AND k.shop = i.shop AND k.goods_code = i.goods_code
        LEFT JOIN kept_promo_day p ON k.oper_day = p.oper_day AND k.shop = p.shop AND k.promo_name = p.promo_name
        LEFT JOIN kept_shop_day s ON k.shop = s.shop AND k.oper_day = s.oper_day) e),
enriched_by_key AS (
  SELECT e.oper_day,
         coalesce(e.shop, 0) AS shop,
         coalesce(e.till, 0) AS till,
         coalesce(e.shift, 0) AS shift,
         coalesce(e.receipt_no, 0) AS receipt_no,
         e.fiscal_doc,
         coalesce(e.receipt_total, 0) AS receipt_total,
         coalesce(e.receipt_discount, 0) AS receipt_discount,
         coalesce(e.line_no, 0) AS line_no,
         coalesce(e.goods_code, 0) AS goods_code,
         coalesce(e.line_qty, 0) AS line_qty,
         coalesce(e.unit_price, 0) AS unit_price,
         coalesce(e.line_discount, 0) AS line_discount,
         coalesce(e.net_unit_price, 0) AS net_unit_price,
         coalesce(e.line_amount, 0) AS line_amount,
         coalesce(e.vat_rate, 0) AS vat_rate,
         coalesce(e.vat_amount, 0) AS vat_amount,
         e.bar_code,
         e.depart_number,
         e.date_commit,
         e.insert_type,
         e.file_name,
         coalesce(e.file_offset, 0) AS file_offset,
         coalesce(e.position_index, 0) AS position_index,
         e.promo_code,
         coalesce(e.promo_qty, 0) AS promo_qty,
         e.advert_guid,
         e.card_number,
         e.advert_type,
         e.is_discount_purchase,
         e.discount_type,
         e.discount_file,
         coalesce(e.discount_offset, 0) AS discount_offset,
         coalesce(e.discount_index, 0) AS discount_index,
         e.mechanic,
         e.promo_name,
         e.goods_name,
         coalesce(e.item_sales, 0) AS item_sales,
         coalesce(e.item_receipts, 0) AS item_receipts,
         coalesce(e.item_discount, 0) AS item_discount,
         coalesce(e.item_qty, 0) AS item_qty,
         coalesce(e.promo_sales, 0) AS promo_sales,
         coalesce(e.promo_receipts, 0) AS promo_receipts,
         coalesce(e.shop_sales, 0) AS shop_sales,
         coalesce(e.shop_receipts, 0) AS shop_receipts,
         CASE WHEN coalesce(e.item_sales, 0) > 0 THEN CAST(coalesce(e.item_discount, 0) AS DOUBLE) / CAST(e.item_sales AS DOUBLE) ELSE 0.0 END AS discount_share,
         CASE WHEN coalesce(e.shop_sales, 0) > 0 THEN CAST(coalesce(e.promo_sales, 0) AS DOUBLE) / CAST(e.shop_sales AS DOUBLE) ELSE 0.0 END AS promo_share_of_shop,
         CASE WHEN coalesce(e.promo_sales, 0) > 0 THEN CAST(coalesce(e.item_sales, 0) AS DOUBLE) / CAST(e.promo_sales AS DOUBLE) ELSE 0.0 END AS item_share_of_promo,
         CASE WHEN coalesce(e.item_qty, 0) > 0 THEN CAST(coalesce(e.item_sales, 0) AS DOUBLE) / CAST(e.item_qty AS DOUBLE) ELSE 0.0 END AS avg_promo_price
  FROM (SELECT k.*, i.item_sales, i.item_receipts, i.item_discount, i.item_qty, p.promo_sales, p.promo_receipts,
               s.shop_sales, s.shop_receipts
        FROM kept k
        LEFT JOIN kept_item_day i ON k.oper_day = i.oper_day AND k.shop = i.shop AND k.goods_code = i.goods_code
        LEFT JOIN kept_promo_day p ON k.oper_day = p.oper_day AND k.shop = p.shop AND k.promo_name = p.promo_name
        LEFT JOIN kept_shop_day_by_key s ON k.shop = s.shop AND k.oper_day = s.oper_day) e)

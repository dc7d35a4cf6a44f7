, ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY fiscal_doc
      ORDER BY file_name NULLS FIRST, file_offset NULLS FIRST, position_index NULLS FIRST,
               discount_file NULLS FIRST, discount_offset NULLS FIRST, discount_index NULLS FIRST) AS rn
  FROM kept)
SELECT shop, oper_day, coalesce(sum(receipt_total), 0) AS shop_sales, count(DISTINCT fiscal_doc) AS shop_receipts
FROM ordered WHERE rn = 1 AND shop IS NOT NULL AND oper_day IS NOT NULL
GROUP BY shop, oper_day

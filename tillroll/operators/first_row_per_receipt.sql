, ordered AS (
  SELECT *, row_number() OVER (
      PARTITION BY fiscal_doc
      ORDER BY file_name NULLS FIRST, file_offset NULLS FIRST, position_index NULLS FIRST,
               discount_file NULLS FIRST, discount_offset NULLS FIRST, discount_index NULLS FIRST) AS rn
  FROM kept)
SELECT fiscal_doc, shop, oper_day, receipt_total, file_name, file_offset, position_index FROM ordered WHERE rn = 1

SELECT promo_name, mechanic, coalesce(sum(line_amount), 0) AS sales,
       count(DISTINCT fiscal_doc) + max(null_doc) AS receipts, coalesce(sum(line_discount), 0) AS discount
FROM (SELECT promo_name, mechanic, file_name, file_offset, position_index, max(line_amount) AS line_amount,
             max(line_discount) AS line_discount, max(fiscal_doc) AS fiscal_doc,
             max(CASE WHEN fiscal_doc IS NULL THEN 1 ELSE 0 END) AS null_doc
      FROM enriched GROUP BY promo_name, mechanic, file_name, file_offset, position_index)
GROUP BY promo_name, mechanic
ORDER BY promo_name NULLS FIRST, mechanic NULLS FIRST

SELECT promo_name, mechanic, coalesce(sum(line_amount), 0) AS sales,
       count(DISTINCT fiscal_doc) + max(CASE WHEN fiscal_doc IS NULL THEN 1 ELSE 0 END) AS receipts,
       coalesce(sum(line_discount), 0) AS discount
FROM kept
GROUP BY promo_name, mechanic
ORDER BY promo_name NULLS FIRST, mechanic NULLS FIRST

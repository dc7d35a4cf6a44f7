SELECT fiscal_doc, count(*) AS receipts, count(DISTINCT shop) AS shops, count(DISTINCT oper_day) AS days
FROM (SELECT DISTINCT fiscal_doc, oper_day, shop, till, shift, receipt_no FROM receipt_lines WHERE fiscal_doc IS NOT NULL)
GROUP BY fiscal_doc HAVING count(*) > 1

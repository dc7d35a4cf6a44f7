-- One offer line per project item, from its first row by journal, line, line number and record id.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY PROJID, ITEMNAME
      ORDER BY JOURNALID NULLS FIRST, LINE NULLS FIRST, LINENUM NULLS FIRST, RECID44 NULLS FIRST) AS rn
  FROM promo_plan)
SELECT PROJID, ITEMNAME, JOURNALID, DESCRIPTION, NAME17,
       CASE WHEN NAME17 IS NOT NULL THEN DESCRIPTION || ' ' || NAME17 ELSE DESCRIPTION END AS offer_text,
       NULLIF(QTYLOWEST, 0) AS qty_lowest, NULLIF(QTYHIGHEST, 0) AS qty_highest, CAST(VALUE AS DOUBLE) AS value
FROM ranked WHERE rn = 1

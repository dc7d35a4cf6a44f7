-- Per project item: the offer text for n+1 multi-buys, else the previous retail price with two decimals.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY PROJID, ITEMNAME
      ORDER BY JOURNALID NULLS FIRST, LINE NULLS FIRST, LINENUM NULLS FIRST, RECID44 NULLS FIRST) AS rn
  FROM promo_plan),
offers AS (
  SELECT PROJID, ITEMNAME, DESCRIPTION, RETAILDISCPRICE,
         coalesce(regexp_matches(DESCRIPTION, '[0-9]+\s*\+\s*1([^0-9]|$)'), false) AS multi_buy
  FROM ranked WHERE rn = 1)
SELECT PROJID, ITEMNAME, multi_buy,
       CASE WHEN multi_buy THEN DESCRIPTION
            WHEN RETAILDISCPRICE IS NULL THEN NULL
            ELSE printf('%.2f', RETAILDISCPRICE) END AS previous_price
FROM offers

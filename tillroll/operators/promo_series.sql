-- Per promotion name over the enriched rows, without the shopper ticket: sales, receipts, discount
-- and the turnover share.
, series AS (
  SELECT promo_name, coalesce(sum(line_amount), 0) AS sales,
         count(DISTINCT fiscal_doc) + max(CASE WHEN fiscal_doc IS NULL THEN 1 ELSE 0 END) AS receipts,
         coalesce(sum(line_discount), 0) AS discount
  FROM enriched WHERE promo_name IS DISTINCT FROM 'Скидка по Билету Докупателя'
  GROUP BY promo_name),
shares AS (
  SELECT promo_name, sales,
         CASE WHEN sum(sales) OVER () <> 0 THEN CAST(sales AS DOUBLE) / CAST(sum(sales) OVER () AS DOUBLE) END AS share
  FROM series)

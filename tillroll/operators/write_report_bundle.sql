SELECT strftime(current_date, '%d_%m_%Y') AS run_stamp, dataset, row_count
FROM (
  SELECT 'detail' AS dataset, (SELECT count(*) FROM enriched) AS row_count
  UNION ALL SELECT 'promo_summary', (SELECT count(*) FROM (SELECT DISTINCT promo_name, mechanic FROM enriched))
  UNION ALL SELECT 'product_summary', (SELECT count(*) FROM (SELECT DISTINCT goods_name FROM enriched))
  UNION ALL SELECT 'top_share', (SELECT least(15, count(*)) FROM shares WHERE share IS NOT NULL)
  UNION ALL SELECT 'top_receipts', (SELECT least(10, count(*)) FROM series)
  UNION ALL SELECT 'top_discount', (SELECT least(10, count(*)) FROM series))

SELECT promo_code, count(*) AS row_count FROM enriched GROUP BY promo_code

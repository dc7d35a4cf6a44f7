SELECT CAST(row_number() OVER (ORDER BY share DESC, promo_name NULLS FIRST) AS INTEGER) AS rank, promo_name, share,
       CASE WHEN sum(share) OVER () <> 0 THEN printf('%.1f%%', 100 * share / sum(share) OVER ()) END AS percent_label
FROM (SELECT * FROM shares WHERE share IS NOT NULL ORDER BY share DESC, promo_name NULLS FIRST LIMIT 15)
ORDER BY rank

SELECT shop, rank, promo_name, receipts
FROM (SELECT shop, promo_name, receipts,
             CAST(row_number() OVER (PARTITION BY shop ORDER BY receipts DESC, promo_name NULLS FIRST) AS INTEGER) AS rank
      FROM (SELECT shop, promo_name,
                   count(DISTINCT fiscal_doc) + max(CASE WHEN fiscal_doc IS NULL THEN 1 ELSE 0 END) AS receipts
            FROM enriched WHERE promo_name IS DISTINCT FROM 'Скидка по Билету Докупателя'
            GROUP BY shop, promo_name))
WHERE rank <= 10

-- Per project item: its distinct placement codes, sorted and joined with ', '.
SELECT PROJID, ITEMNAME,
       coalesce(string_agg(DISTINCT PROMOPLACEID35, ', ' ORDER BY PROMOPLACEID35), '') AS placements,
       count(DISTINCT PROMOPLACEID35) AS placement_count
FROM promo_plan
GROUP BY PROJID, ITEMNAME

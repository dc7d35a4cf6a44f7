-- Per project attribute combination: the number of distinct items.
SELECT PROJID, PROJGROUPID, FROMDATE, TODATE, ITEMBUYERGROUPID, SALECHANELID,
       count(DISTINCT ITEMNAME) AS item_count
FROM promo_plan
GROUP BY PROJID, PROJGROUPID, FROMDATE, TODATE, ITEMBUYERGROUPID, SALECHANELID

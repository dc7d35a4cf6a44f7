-- Distinct project, period, group, channel, type, journal and item combinations.
SELECT DISTINCT PROJID, TODATE, FROMDATE, ITEMBUYERGROUPID, SALECHANELID, PROJGROUPID, JOURNALID, ITEMNAME
FROM promo_plan

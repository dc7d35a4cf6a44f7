-- Per project period relative to today: days until the start, inclusive duration, start weekday (Monday 0).
SELECT PROJID, FROMDATE, TODATE,
       CAST(CAST(FROMDATE AS DATE) - current_date AS INTEGER) AS days_to_start,
       CAST(CAST(TODATE AS DATE) - CAST(FROMDATE AS DATE) + 1 AS INTEGER) AS duration_days,
       CAST(isodow(CAST(FROMDATE AS DATE)) - 1 AS INTEGER) AS start_weekday
FROM (SELECT DISTINCT PROJID, FROMDATE, TODATE FROM promo_plan)

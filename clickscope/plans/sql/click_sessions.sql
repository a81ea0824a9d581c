-- Visits of each source: a pause of more than 600 seconds starts a new one (de-duplicated clicks).
WITH d AS (SELECT DISTINCT * FROM click_log WHERE click_time IS NOT NULL),
p AS (SELECT *, lag(click_time) OVER (PARTITION BY ip ORDER BY click_time, click_id) AS before FROM d),
v AS (SELECT *, count(*) FILTER (before IS NULL OR click_time > before + INTERVAL 600 SECOND)
                OVER (PARTITION BY ip ORDER BY click_time, click_id) AS visit FROM p)
SELECT ip, min(click_time) AS visit_start, max(click_time) AS visit_end, count(*) AS clicks,
       count(DISTINCT app) AS apps, count(*) FILTER (is_attributed = 1) AS attributed
FROM v GROUP BY ip, visit

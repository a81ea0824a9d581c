-- Per source ip over de-duplicated clicks.
WITH d AS (SELECT DISTINCT * FROM click_log)
SELECT ip,
       count(*) AS clicks,
       count(*) FILTER (WHERE is_attributed = 1) AS attributed,
       CAST(count(*) FILTER (WHERE is_attributed = 1) AS DOUBLE) / nullif(count(is_attributed), 0)
         AS attribution_rate,
       min(click_time) AS first_click,
       max(click_time) AS last_click,
       count(DISTINCT app) AS apps,
       count(DISTINCT channel) AS channels
FROM d GROUP BY ip

-- Per app over de-duplicated clicks.
WITH d AS (SELECT DISTINCT * FROM click_log)
SELECT app,
       count(*) AS clicks,
       count(DISTINCT ip) AS ips,
       count(*) FILTER (WHERE is_attributed = 1) AS attributed,
       CAST(count(*) FILTER (WHERE is_attributed = 1) AS DOUBLE) / nullif(count(is_attributed), 0)
         AS attribution_rate
FROM d GROUP BY app

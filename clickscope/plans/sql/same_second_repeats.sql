-- Per source: clicks repeating an already clicked second (de-duplicated clicks).
WITH d AS (SELECT DISTINCT * FROM click_log),
s AS (SELECT ip, click_time, count(*) AS n FROM d
      WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2)
SELECT ip, CAST(sum(n) - count(*) AS BIGINT) AS repeats, max(n) AS busiest_second_clicks
FROM s GROUP BY ip HAVING sum(n) - count(*) > 0

-- Sources with at least 100 clicks in some [t, t + 600] s span (de-duplicated clicks).
WITH d AS (SELECT DISTINCT * FROM click_log),
s AS (SELECT ip, CAST(floor(epoch(click_time)) AS BIGINT) AS t, count(*) AS n
      FROM d WHERE ip IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2),
w AS (SELECT ip, t, sum(n) OVER (PARTITION BY ip ORDER BY t
                                 RANGE BETWEEN CURRENT ROW AND 600 FOLLOWING) AS c FROM s),
m AS (SELECT ip, t, c, max(c) OVER (PARTITION BY ip) AS peak FROM w)
SELECT ip, CAST(peak AS BIGINT) AS peak_clicks, to_timestamp(min(t)) AS peak_start
FROM m WHERE c = peak AND peak >= 100
GROUP BY ip, peak

-- The 100 sources with the most de-duplicated clicks; share of all de-duplicated rows.
WITH d AS (SELECT DISTINCT * FROM click_log),
c AS (SELECT ip, count(*) AS clicks FROM d WHERE ip IS NOT NULL GROUP BY ip),
r AS (SELECT CAST(row_number() OVER (ORDER BY clicks DESC, ip) AS INTEGER) AS rank, ip, clicks FROM c)
SELECT rank, ip, clicks, CAST(clicks AS DOUBLE) / (SELECT count(*) FROM d) AS share
FROM r WHERE rank <= 100

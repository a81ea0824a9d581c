-- Per source with at least 20 gaps: its median gap and the share of gaps within a tenth of it.
WITH s AS (SELECT DISTINCT ip, epoch(click_time)::BIGINT AS t FROM click_log WHERE ip IS NOT NULL AND click_time IS NOT NULL),
g AS (SELECT ip, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS gap FROM s),
b AS (SELECT ip, count(gap) AS gaps, quantile_disc(gap, 0.5) AS beat FROM g WHERE gap IS NOT NULL GROUP BY ip),
r AS (SELECT ip, gaps, beat, count(*) FILTER (10 * abs(gap - beat) <= beat) / gaps AS on_beat
      FROM g JOIN b USING (ip) WHERE gap IS NOT NULL AND gaps >= 20 GROUP BY ip, gaps, beat)
SELECT *, beat >= 10 AND on_beat >= 0.5 AS clockwork FROM r

-- The ip's other clicks in [t - 600, t] seconds.
WITH c AS (
  SELECT click_id, ip, app, device, os, channel, is_attributed,
         CAST(floor(epoch(click_time)) AS BIGINT) AS utc_click_time,
         CAST(floor(epoch(attributed_time)) AS BIGINT) AS utc_attributed_time,
         received_at,
         row_number() OVER (PARTITION BY click_id) AS copy_no  -- replays are identical copies
  FROM click_log)
SELECT click_id, ip, utc_click_time, count(utc_click_time) OVER bwd - 1 AS count_click_last_ten_mins
FROM c
WINDOW run AS (PARTITION BY ip, app ORDER BY utc_click_time NULLS FIRST, click_id, copy_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       prior AS (PARTITION BY ip, app ORDER BY utc_click_time NULLS FIRST, click_id, copy_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       seq AS (PARTITION BY ip ORDER BY utc_click_time NULLS FIRST, click_id, copy_no),
       fwd AS (PARTITION BY ip ORDER BY utc_click_time NULLS FIRST
               RANGE BETWEEN CURRENT ROW AND 600 FOLLOWING),
       bwd AS (PARTITION BY ip ORDER BY utc_click_time NULLS FIRST
               RANGE BETWEEN 600 PRECEDING AND CURRENT ROW)

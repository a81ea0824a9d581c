-- Feature table of the log with a hot source: epoch seconds, running attribution rate per (ip, app),
-- seconds since the ip's previous click, and the ip's clicks in the next 600 s.
WITH c AS (
  SELECT click_id, ip, app, device, os, channel, is_attributed,
         CAST(floor(epoch(click_time)) AS BIGINT) AS utc_click_time,
         CAST(floor(epoch(attributed_time)) AS BIGINT) AS utc_attributed_time,
         received_at,
         row_number() OVER (PARTITION BY click_id) AS copy_no  -- replays are identical copies
  FROM hot_click_log)
SELECT click_id, ip, app, device, os, channel, is_attributed, utc_click_time, utc_attributed_time,
       CAST(sum(is_attributed) OVER run AS DOUBLE)
         / nullif(count(utc_click_time) OVER run, 0)              AS avg_valid_click_count,
       coalesce(utc_click_time - lag(utc_click_time) OVER seq, 0) AS click_time_delta,
       count(utc_click_time) OVER fwd - 1                         AS count_click_in_ten_mins,
       received_at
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

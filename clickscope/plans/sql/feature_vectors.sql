-- The nine features of every feature row without a null feature, as one array.
WITH c AS (
  SELECT click_id, ip, app, device, os, channel, is_attributed,
         CAST(floor(epoch(click_time)) AS BIGINT) AS utc_click_time,
         CAST(floor(epoch(attributed_time)) AS BIGINT) AS utc_attributed_time,
         received_at,
         row_number() OVER (PARTITION BY click_id) AS copy_no  -- replays are identical copies
  FROM click_log)
, f AS (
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
)
SELECT click_id, is_attributed,
       [CAST(ip AS DOUBLE), CAST(app AS DOUBLE), CAST(device AS DOUBLE), CAST(os AS DOUBLE),
        CAST(channel AS DOUBLE), CAST(utc_click_time AS DOUBLE), avg_valid_click_count,
        CAST(click_time_delta AS DOUBLE), CAST(count_click_in_ten_mins AS DOUBLE)] AS features
FROM f WHERE ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
  AND channel IS NOT NULL AND utc_click_time IS NOT NULL AND avg_valid_click_count IS NOT NULL
  AND click_time_delta IS NOT NULL AND count_click_in_ten_mins IS NOT NULL

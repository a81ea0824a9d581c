-- Slots with at most two distinct values over feature rows without a null feature,
-- each value with its category: 0.0 first when present, then ascending.
WITH f AS (
  WITH c AS (
    SELECT click_id, ip, app, device, os, channel, is_attributed,
           CAST(floor(epoch(click_time)) AS BIGINT) AS utc_click_time,
           CAST(floor(epoch(attributed_time)) AS BIGINT) AS utc_attributed_time,
           received_at,
           row_number() OVER (PARTITION BY click_id) AS copy_no  -- replays are identical copies
    FROM click_log)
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
),
u AS (SELECT * FROM f
      WHERE ip IS NOT NULL AND app IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL
        AND channel IS NOT NULL AND utc_click_time IS NOT NULL AND avg_valid_click_count IS NOT NULL
        AND click_time_delta IS NOT NULL AND count_click_in_ten_mins IS NOT NULL),
v AS (
  SELECT 0 AS slot, 'ip' AS feature, CAST(ip AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 1 AS slot, 'app' AS feature, CAST(app AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 2 AS slot, 'device' AS feature, CAST(device AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 3 AS slot, 'os' AS feature, CAST(os AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 4 AS slot, 'channel' AS feature, CAST(channel AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 5 AS slot, 'utc_click_time' AS feature, CAST(utc_click_time AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 6 AS slot, 'avg_valid_click_count' AS feature, CAST(avg_valid_click_count AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 7 AS slot, 'click_time_delta' AS feature, CAST(click_time_delta AS DOUBLE) AS value FROM u
  UNION ALL
  SELECT 8 AS slot, 'count_click_in_ten_mins' AS feature, CAST(count_click_in_ten_mins AS DOUBLE) AS value FROM u
  ),
d AS (SELECT DISTINCT slot, feature, value FROM v),
cat AS (SELECT slot FROM d GROUP BY slot HAVING count(*) <= 2)
SELECT d.slot, d.feature, d.value,
       CAST(row_number() OVER (PARTITION BY d.slot ORDER BY (d.value <> 0.0), d.value) - 1 AS INTEGER) AS category
FROM d JOIN cat ON d.slot = cat.slot

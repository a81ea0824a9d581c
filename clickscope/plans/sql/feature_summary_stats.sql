-- Per feature column of the feature table: counts, range, mean and sample stddev.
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
)
SELECT 'ip' AS feature_name, count(ip) AS non_null, count(*) - count(ip) AS nulls,
       CAST(min(ip) AS DOUBLE) AS min, CAST(max(ip) AS DOUBLE) AS max,
       avg(CAST(ip AS DOUBLE)) AS mean, stddev_samp(CAST(ip AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'app' AS feature_name, count(app) AS non_null, count(*) - count(app) AS nulls,
       CAST(min(app) AS DOUBLE) AS min, CAST(max(app) AS DOUBLE) AS max,
       avg(CAST(app AS DOUBLE)) AS mean, stddev_samp(CAST(app AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'device' AS feature_name, count(device) AS non_null, count(*) - count(device) AS nulls,
       CAST(min(device) AS DOUBLE) AS min, CAST(max(device) AS DOUBLE) AS max,
       avg(CAST(device AS DOUBLE)) AS mean, stddev_samp(CAST(device AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'os' AS feature_name, count(os) AS non_null, count(*) - count(os) AS nulls,
       CAST(min(os) AS DOUBLE) AS min, CAST(max(os) AS DOUBLE) AS max,
       avg(CAST(os AS DOUBLE)) AS mean, stddev_samp(CAST(os AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'channel' AS feature_name, count(channel) AS non_null, count(*) - count(channel) AS nulls,
       CAST(min(channel) AS DOUBLE) AS min, CAST(max(channel) AS DOUBLE) AS max,
       avg(CAST(channel AS DOUBLE)) AS mean, stddev_samp(CAST(channel AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'utc_click_time' AS feature_name, count(utc_click_time) AS non_null, count(*) - count(utc_click_time) AS nulls,
       CAST(min(utc_click_time) AS DOUBLE) AS min, CAST(max(utc_click_time) AS DOUBLE) AS max,
       avg(CAST(utc_click_time AS DOUBLE)) AS mean, stddev_samp(CAST(utc_click_time AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'avg_valid_click_count' AS feature_name, count(avg_valid_click_count) AS non_null, count(*) - count(avg_valid_click_count) AS nulls,
       CAST(min(avg_valid_click_count) AS DOUBLE) AS min, CAST(max(avg_valid_click_count) AS DOUBLE) AS max,
       avg(CAST(avg_valid_click_count AS DOUBLE)) AS mean, stddev_samp(CAST(avg_valid_click_count AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'click_time_delta' AS feature_name, count(click_time_delta) AS non_null, count(*) - count(click_time_delta) AS nulls,
       CAST(min(click_time_delta) AS DOUBLE) AS min, CAST(max(click_time_delta) AS DOUBLE) AS max,
       avg(CAST(click_time_delta AS DOUBLE)) AS mean, stddev_samp(CAST(click_time_delta AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'count_click_in_ten_mins' AS feature_name, count(count_click_in_ten_mins) AS non_null, count(*) - count(count_click_in_ten_mins) AS nulls,
       CAST(min(count_click_in_ten_mins) AS DOUBLE) AS min, CAST(max(count_click_in_ten_mins) AS DOUBLE) AS max,
       avg(CAST(count_click_in_ten_mins AS DOUBLE)) AS mean, stddev_samp(CAST(count_click_in_ten_mins AS DOUBLE)) AS stddev FROM f
UNION ALL
SELECT 'is_attributed' AS feature_name, count(is_attributed) AS non_null, count(*) - count(is_attributed) AS nulls,
       CAST(min(is_attributed) AS DOUBLE) AS min, CAST(max(is_attributed) AS DOUBLE) AS max,
       avg(CAST(is_attributed AS DOUBLE)) AS mean, stddev_samp(CAST(is_attributed AS DOUBLE)) AS stddev FROM f

-- Per channel: installs after the late attribution merge and their delay in seconds.
WITH merged AS (
WITH d AS (SELECT DISTINCT * FROM click_log),
w AS (SELECT click_id, attributed_time AS msg_time
      FROM (SELECT *, row_number() OVER (PARTITION BY click_id
                                         ORDER BY received_at DESC, update_id DESC) AS r
            FROM attribution_updates)
      WHERE r = 1)
SELECT d.click_id, ip, app, device, os, channel, click_time,
       CASE WHEN w.click_id IS NULL THEN d.attributed_time ELSE w.msg_time END AS attributed_time,
       CASE WHEN w.click_id IS NULL THEN d.is_attributed
            ELSE CAST(w.msg_time IS NOT NULL AS INTEGER) END AS is_attributed,
       received_at
FROM d LEFT JOIN w ON d.click_id = w.click_id),
delays AS (
  SELECT channel, coalesce(is_attributed = 1, false) AS install,
         CASE WHEN is_attributed = 1
              THEN CAST(floor(epoch(attributed_time)) - floor(epoch(click_time)) AS BIGINT) END AS delay
  FROM merged)
SELECT channel, count(*) AS clicks, count_if(install) AS installs,
       count_if(install AND delay IS NULL) AS untimed_installs, count(*) FILTER (delay < 0) AS negative_delays,
       quantile_disc(delay, 0.1) FILTER (delay >= 0) AS p10,
       quantile_disc(delay, 0.5) FILTER (delay >= 0) AS p50,
       quantile_disc(delay, 0.9) FILTER (delay >= 0) AS p90
FROM delays GROUP BY channel

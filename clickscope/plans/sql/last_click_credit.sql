-- Per install after the late attribution merge: the last click of its source and app up to the install.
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
FROM d LEFT JOIN w ON d.click_id = w.click_id)
SELECT i.click_id, i.channel, l.click_id AS last_click_id, l.channel AS last_channel
FROM merged i LEFT JOIN merged l ON l.ip = i.ip AND l.app = i.app AND l.click_time <= i.attributed_time
WHERE i.is_attributed = 1 AND i.attributed_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.click_id ORDER BY l.click_time DESC NULLS LAST, l.click_id DESC) = 1

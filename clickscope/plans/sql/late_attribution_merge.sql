-- De-duplicated clicks with each click's latest message (by received_at, then
-- update_id) applied: a time attributes the click, a null withdraws it.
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
FROM d LEFT JOIN w ON d.click_id = w.click_id

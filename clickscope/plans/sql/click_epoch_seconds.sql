-- Both timestamps as whole epoch seconds, rounded down.
SELECT click_id, ip, app, device, os, channel, is_attributed, received_at,
       CAST(floor(epoch(click_time)) AS BIGINT)      AS utc_click_time,
       CAST(floor(epoch(attributed_time)) AS BIGINT) AS utc_attributed_time
FROM click_log

-- Per (ip, app) over all logged rows: the running state after the last click.
SELECT ip, app,
       count(click_time) AS timed_clicks,
       CAST(sum(is_attributed) AS BIGINT) AS attributed_sum,
       CAST(sum(is_attributed) AS DOUBLE) / nullif(count(click_time), 0) AS rate,
       max(click_time) AS last_click
FROM click_log GROUP BY ip, app

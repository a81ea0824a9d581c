-- Per UTC hour of arrival: rows, rows more than an hour late, longest delay, timeless rows.
SELECT to_timestamp(CAST(floor(epoch(received_at) / 3600) AS BIGINT) * 3600) AS arrival_hour,
       count(*) AS row_count,
       count(*) FILTER (WHERE click_time IS NOT NULL
                          AND floor(epoch(received_at)) - floor(epoch(click_time)) > 3600) AS late_rows,
       CAST(max(floor(epoch(received_at)) - floor(epoch(click_time))) AS BIGINT) AS max_delay_seconds,
       count(*) FILTER (WHERE click_time IS NULL) AS null_time_rows
FROM click_log GROUP BY 1

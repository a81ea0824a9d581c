-- Every logged row with the first problem that makes it unusable, or null.
SELECT *,
       CASE WHEN ip IS NULL THEN 'null_ip'
            WHEN device IS NULL THEN 'null_device'
            WHEN click_time IS NULL THEN 'null_click_time'
            WHEN is_attributed IS NULL THEN 'null_label'
            WHEN is_attributed NOT IN (0, 1) THEN 'bad_label' END AS problem
FROM click_log

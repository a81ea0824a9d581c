-- De-duplicated clicks whose label and attribution time contradict each other.
WITH d AS (SELECT DISTINCT * FROM click_log),
k AS (SELECT click_id,
             CASE WHEN is_attributed = 1 AND attributed_time IS NULL THEN 'attributed_without_time'
                  WHEN is_attributed = 0 AND attributed_time IS NOT NULL THEN 'time_without_label'
                  WHEN attributed_time < click_time THEN 'attributed_before_click' END AS conflict
      FROM d)
SELECT click_id, conflict FROM k WHERE conflict IS NOT NULL

-- One row per click id; rows sharing an id are identical copies.
SELECT DISTINCT * FROM click_log

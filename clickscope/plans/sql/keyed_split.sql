-- Train/test side of each distinct click id: first 8 hex digits of md5('42:' || id) mod 100.
WITH ids AS (SELECT DISTINCT click_id FROM click_log),
b AS (SELECT click_id,
             CAST(CAST('0x' || substr(md5('42:' || CAST(click_id AS VARCHAR)), 1, 8) AS BIGINT) % 100
                  AS INTEGER) AS bucket
      FROM ids)
SELECT click_id, bucket, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split FROM b

-- Lenient timestamp and day of every visit_date.
WITH p AS (SELECT row_id, coalesce(try_strptime(trim(visit_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(visit_date), '%Y-%m-%d'),
                    try_strptime(trim(visit_date), '%Y/%m/%d')) AS visit_ts FROM web_traffic)
SELECT row_id, visit_ts, CAST(visit_ts AS DATE) AS day, (SELECT count(visit_ts) FROM p) > 0 AS parse_ok FROM p

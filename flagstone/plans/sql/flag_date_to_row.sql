-- The representative row of every parsed web_traffic day.
WITH parsed AS (SELECT row_id, coalesce(try_strptime(trim(visit_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(visit_date), '%Y-%m-%d'),
                    try_strptime(trim(visit_date), '%Y/%m/%d')) AS ts FROM web_traffic)
SELECT CAST(ts AS DATE) AS day, arg_min(row_id, (ts, row_id)) AS row_index
FROM parsed WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)

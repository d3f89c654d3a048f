-- Rows, mean sessions and mean bounce rate per parsed traffic day.
WITH p AS (SELECT CAST(coalesce(try_strptime(trim(visit_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(visit_date), '%Y-%m-%d'),
                    try_strptime(trim(visit_date), '%Y/%m/%d')) AS DATE) AS day,
                  CASE WHEN isnan(sessions) THEN NULL ELSE sessions END AS s,
                  CASE WHEN isnan(bounce_rate) THEN NULL ELSE bounce_rate END AS b FROM web_traffic)
SELECT day, count(*) AS n_rows, avg(s) AS mean_sessions, avg(b) AS mean_bounce_rate FROM p WHERE day IS NOT NULL GROUP BY day

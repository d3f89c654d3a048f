-- Time metadata of web_traffic visit dates.
WITH days AS (
    SELECT DISTINCT CAST(coalesce(try_strptime(trim(visit_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(visit_date), '%Y-%m-%d'),
                    try_strptime(trim(visit_date), '%Y/%m/%d')) AS DATE) AS d FROM web_traffic
),
ok AS (SELECT * FROM days WHERE d IS NOT NULL),
gaps AS (SELECT CAST(d - lag(d) OVER (ORDER BY d) AS DOUBLE) AS gap FROM ok),
m AS (SELECT quantile_cont(gap, 0.5) AS g FROM gaps WHERE gap IS NOT NULL)
SELECT 'visit_date' AS time_col, (SELECT count(*) FROM ok) > 0 AS parse_ok, (SELECT count(*) FROM ok) AS n_unique_dates,
       CASE WHEN (SELECT count(*) FROM ok) >= 2 THEN g END AS median_gap_days,
       CASE WHEN (SELECT count(*) FROM ok) < 2 THEN NULL WHEN g <= 1 THEN 'daily' WHEN g <= 7 THEN 'weekly-ish' ELSE 'monthly-ish' END AS cadence,
       ['page_id'] AS id_cols
FROM m

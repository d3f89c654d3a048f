-- AR(1) least-squares residual flags on traffic daily means.
WITH parsed AS (SELECT row_id, coalesce(try_strptime(trim(visit_date), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(trim(visit_date), '%Y-%m-%d'),
                    try_strptime(trim(visit_date), '%Y/%m/%d')) AS ts, sessions, bounce_rate FROM web_traffic),
long AS (
    SELECT row_id, ts, CAST(ts AS DATE) AS day, 'sessions' AS columns, CASE WHEN isnan(sessions) THEN NULL ELSE sessions END AS x FROM parsed WHERE ts IS NOT NULL
    UNION ALL
    SELECT row_id, ts, CAST(ts AS DATE), 'bounce_rate', CASE WHEN isnan(bounce_rate) THEN NULL ELSE bounce_rate END FROM parsed WHERE ts IS NOT NULL
),
series AS (SELECT columns, day, avg(x) AS y FROM long GROUP BY columns, day HAVING avg(x) IS NOT NULL),
day_rows AS (SELECT CAST(ts AS DATE) AS day, arg_min(row_id, (ts, row_id)) AS row_index FROM parsed WHERE ts IS NOT NULL GROUP BY CAST(ts AS DATE)),
ordered AS (
    SELECT *, lag(y) OVER (PARTITION BY columns ORDER BY day) AS y_prev, count(*) OVER (PARTITION BY columns) AS len
    FROM series
),
pairs AS (SELECT * FROM ordered WHERE y_prev IS NOT NULL AND len >= 10),
fit AS (SELECT columns, regr_slope(y, y_prev) AS phi, regr_intercept(y, y_prev) AS c FROM pairs GROUP BY columns),
res AS (SELECT p.*, p.y - f.c - f.phi * p.y_prev AS resid FROM pairs p JOIN fit f USING (columns)),
sd AS (SELECT columns, stddev_samp(resid) AS s FROM res GROUP BY columns),
z AS (SELECT r.*, round_even(abs(r.resid / sd.s) * 1000, 0) / 1000 AS z FROM res r JOIN sd USING (columns) WHERE sd.s > 0)
SELECT d.row_index, 'timeseries.fable.ARIMA_resid' AS detector, z AS score,
       CASE WHEN z >= 4 THEN 'high' ELSE 'medium' END AS severity, z.columns, 'std resid >= 3' AS notes
FROM z JOIN day_rows d USING (day) WHERE z >= 3

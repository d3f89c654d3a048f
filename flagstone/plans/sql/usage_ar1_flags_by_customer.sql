-- AR(1) residual flags on each account's daily mean minutes.
WITH series AS (
    SELECT customer_id, 'active_minutes' AS columns, date AS day, avg(active_minutes) AS y
    FROM usage_daily GROUP BY customer_id, date HAVING avg(active_minutes) IS NOT NULL
),
ordered AS (
    SELECT *, lag(y) OVER (PARTITION BY customer_id, columns ORDER BY day) AS y_prev, count(*) OVER (PARTITION BY customer_id, columns) AS len
    FROM series
),
pairs AS (SELECT * FROM ordered WHERE y_prev IS NOT NULL AND len >= 10),
fit AS (SELECT customer_id, columns, regr_slope(y, y_prev) AS phi, regr_intercept(y, y_prev) AS c FROM pairs GROUP BY customer_id, columns),
res AS (SELECT p.*, p.y - f.c - f.phi * p.y_prev AS resid FROM pairs p JOIN fit f USING (customer_id, columns)),
sd AS (SELECT customer_id, columns, stddev_samp(resid) AS s FROM res GROUP BY customer_id, columns),
z AS (SELECT r.*, round_even(abs(r.resid / sd.s) * 1000, 0) / 1000 AS z FROM res r JOIN sd USING (customer_id, columns) WHERE sd.s > 0)
SELECT customer_id, day AS date, 'timeseries.fable.ARIMA_resid' AS detector, z AS score,
       CASE WHEN z >= 4 THEN 'high' ELSE 'medium' END AS severity, columns, 'std resid >= 3' AS notes
FROM z WHERE z >= 3

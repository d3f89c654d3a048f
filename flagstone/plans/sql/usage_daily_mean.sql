-- Rows, mean minutes and mean sessions per usage date.
SELECT date, count(*) AS n_rows, avg(active_minutes) AS mean_minutes, avg(sessions) AS mean_sessions FROM usage_daily GROUP BY date

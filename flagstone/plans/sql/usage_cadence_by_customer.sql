-- Cadence of each account's usage dates.
WITH days AS (SELECT DISTINCT customer_id, date FROM usage_daily WHERE date IS NOT NULL),
gaps AS (SELECT customer_id, CAST(date - lag(date) OVER (PARTITION BY customer_id ORDER BY date) AS DOUBLE) AS gap FROM days),
g AS (SELECT customer_id, count(*) AS n_unique_dates, quantile_cont(gap, 0.5) AS median_gap_days FROM gaps GROUP BY customer_id)
SELECT customer_id, n_unique_dates, median_gap_days,
       CASE WHEN median_gap_days IS NULL THEN NULL WHEN median_gap_days <= 1 THEN 'daily'
            WHEN median_gap_days <= 7 THEN 'weekly-ish' ELSE 'monthly-ish' END AS cadence
FROM g

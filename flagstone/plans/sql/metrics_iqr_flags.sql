-- IQR flags (k = 1.5) on account spend and visits.
WITH long_all AS (
    SELECT row_id AS row_index, 'monthly_spend' AS columns,
           CASE WHEN isnan(CAST(monthly_spend AS DOUBLE)) THEN NULL ELSE CAST(monthly_spend AS DOUBLE) END AS x
    FROM account_metrics
    UNION ALL
    SELECT row_id AS row_index, 'visits_30d' AS columns,
           CASE WHEN isnan(CAST(visits_30d AS DOUBLE)) THEN NULL ELSE CAST(visits_30d AS DOUBLE) END AS x
    FROM account_metrics
),
v AS (SELECT * FROM long_all WHERE x IS NOT NULL),
iqr_fit AS (
    SELECT columns, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY columns
),
iqr_fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM iqr_fit WHERE q3 - q1 > 0
),
iqr_flags AS (
    SELECT v.row_index, 'univariate.IQR' AS detector,
           round_even(raw * 1000, 0) / 1000 AS score,
           CASE WHEN raw >= 2 THEN 'high' WHEN raw >= 1 THEN 'medium' ELSE 'low' END AS severity,
           v.columns,
           printf('Q1=%.3f Q3=%.3f IQR=%.3f k=%.2f', round_even(q1 * 1000, 0) / 1000,
                  round_even(q3 * 1000, 0) / 1000, round_even(iqr * 1000, 0) / 1000, 1.5) AS notes
    FROM (
        SELECT v.*, f.q1, f.q3, f.iqr,
               CASE WHEN v.x < f.lower_fence THEN (f.lower_fence - v.x) / f.iqr
                    ELSE (v.x - f.upper_fence) / f.iqr END AS raw
        FROM v v JOIN iqr_fences f ON v.columns = f.columns
        WHERE v.x < f.lower_fence OR v.x > f.upper_fence
    ) v
)
SELECT row_index, detector, score, severity, columns, notes FROM iqr_flags

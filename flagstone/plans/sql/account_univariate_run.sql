-- Account run: IQR and MAD, sanitize, 5% cap, support 1, in output order.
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
),
mad_median AS (
    SELECT columns, quantile_cont(x, 0.5) AS med FROM v GROUP BY columns
),
mad_fit AS (
    SELECT v.columns, any_value(m.med) AS med, 1.4826 * quantile_cont(abs(v.x - m.med), 0.5) AS mad
    FROM v v JOIN mad_median m ON v.columns = m.columns GROUP BY v.columns
),
mad_flags AS (
    SELECT v.row_index, 'univariate.MAD' AS detector,
           round_even(raw * 1000, 0) / 1000 AS score,
           CASE WHEN raw >= 3.5 + 1 THEN 'high' ELSE 'medium' END AS severity,
           v.columns,
           printf('median=%.3f MAD=%.3f z_thresh=%.2f', round_even(med * 1000, 0) / 1000,
                  round_even(mad * 1000, 0) / 1000, 3.5) AS notes
    FROM (
        SELECT v.*, m.med, m.mad, abs(v.x - m.med) / m.mad AS raw
        FROM v v JOIN mad_fit m ON v.columns = m.columns
        WHERE m.mad > 0
    ) v
    WHERE raw >= 3.5
),
all_flags AS (SELECT row_index, detector, score, severity, columns, notes FROM iqr_flags UNION ALL SELECT row_index, detector, score, severity, columns, notes FROM mad_flags),
clean AS (SELECT * FROM all_flags WHERE row_index IS NOT NULL AND (score IS NULL OR isfinite(score))),
per_row AS (SELECT row_index, max(score) AS s FROM clean GROUP BY row_index),
ranked AS (SELECT row_index, row_number() OVER (ORDER BY s DESC NULLS LAST, row_index) AS r FROM per_row),
capped AS (
    SELECT f.* FROM clean f JOIN ranked USING (row_index)
    WHERE r <= ceil((SELECT count(*) FROM account_metrics) * (CAST(5 AS DOUBLE) / 100.0))
)
SELECT row_number() OVER (ORDER BY score DESC NULLS FIRST, detector, columns, row_index) AS position, row_index, detector, score, severity, columns, notes FROM capped

-- IQR and MAD over both detection inputs, 10% cap, support 2.
WITH acc_long AS (
    SELECT row_id AS row_index, 'monthly_spend' AS columns,
           CASE WHEN isnan(CAST(monthly_spend AS DOUBLE)) THEN NULL ELSE CAST(monthly_spend AS DOUBLE) END AS x
    FROM account_metrics
    UNION ALL
    SELECT row_id AS row_index, 'visits_30d' AS columns,
           CASE WHEN isnan(CAST(visits_30d AS DOUBLE)) THEN NULL ELSE CAST(visits_30d AS DOUBLE) END AS x
    FROM account_metrics
),
acc_v AS (SELECT * FROM acc_long WHERE x IS NOT NULL),
acc_iqr_fit AS (
    SELECT columns, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM acc_v GROUP BY columns
),
acc_iqr_fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM acc_iqr_fit WHERE q3 - q1 > 0
),
acc_iqr AS (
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
        FROM acc_v v JOIN acc_iqr_fences f ON v.columns = f.columns
        WHERE v.x < f.lower_fence OR v.x > f.upper_fence
    ) v
),
acc_mad_median AS (
    SELECT columns, quantile_cont(x, 0.5) AS med FROM acc_v GROUP BY columns
),
acc_mad_fit AS (
    SELECT v.columns, any_value(m.med) AS med, 1.4826 * quantile_cont(abs(v.x - m.med), 0.5) AS mad
    FROM acc_v v JOIN acc_mad_median m ON v.columns = m.columns GROUP BY v.columns
),
acc_mad AS (
    SELECT v.row_index, 'univariate.MAD' AS detector,
           round_even(raw * 1000, 0) / 1000 AS score,
           CASE WHEN raw >= 3.5 + 1 THEN 'high' ELSE 'medium' END AS severity,
           v.columns,
           printf('median=%.3f MAD=%.3f z_thresh=%.2f', round_even(med * 1000, 0) / 1000,
                  round_even(mad * 1000, 0) / 1000, 3.5) AS notes
    FROM (
        SELECT v.*, m.med, m.mad, abs(v.x - m.med) / m.mad AS raw
        FROM acc_v v JOIN acc_mad_fit m ON v.columns = m.columns
        WHERE m.mad > 0
    ) v
    WHERE raw >= 3.5
),
acc_all AS (SELECT row_index, detector, score, severity, columns, notes FROM acc_iqr UNION ALL SELECT row_index, detector, score, severity, columns, notes FROM acc_mad),
acc_per_row AS (SELECT row_index, max(score) AS s FROM acc_all GROUP BY row_index),
acc_ranked AS (SELECT row_index, row_number() OVER (ORDER BY s DESC NULLS LAST, row_index) AS r FROM acc_per_row),
acc_capped AS (
    SELECT f.* FROM acc_all f JOIN acc_ranked USING (row_index)
    WHERE r <= ceil((SELECT count(*) FROM account_metrics) * (CAST(10 AS DOUBLE) / 100.0))
),
acc_kept AS (
    SELECT * FROM acc_capped
    WHERE columns IN (SELECT columns FROM acc_capped GROUP BY columns HAVING count(*) >= 2)
),
trf_long AS (
    SELECT row_id AS row_index, 'sessions' AS columns,
           CASE WHEN isnan(CAST(sessions AS DOUBLE)) THEN NULL ELSE CAST(sessions AS DOUBLE) END AS x
    FROM web_traffic
    UNION ALL
    SELECT row_id AS row_index, 'bounce_rate' AS columns,
           CASE WHEN isnan(CAST(bounce_rate AS DOUBLE)) THEN NULL ELSE CAST(bounce_rate AS DOUBLE) END AS x
    FROM web_traffic
),
trf_v AS (SELECT * FROM trf_long WHERE x IS NOT NULL),
trf_iqr_fit AS (
    SELECT columns, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM trf_v GROUP BY columns
),
trf_iqr_fences AS (
    SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM trf_iqr_fit WHERE q3 - q1 > 0
),
trf_iqr AS (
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
        FROM trf_v v JOIN trf_iqr_fences f ON v.columns = f.columns
        WHERE v.x < f.lower_fence OR v.x > f.upper_fence
    ) v
),
trf_mad_median AS (
    SELECT columns, quantile_cont(x, 0.5) AS med FROM trf_v GROUP BY columns
),
trf_mad_fit AS (
    SELECT v.columns, any_value(m.med) AS med, 1.4826 * quantile_cont(abs(v.x - m.med), 0.5) AS mad
    FROM trf_v v JOIN trf_mad_median m ON v.columns = m.columns GROUP BY v.columns
),
trf_mad AS (
    SELECT v.row_index, 'univariate.MAD' AS detector,
           round_even(raw * 1000, 0) / 1000 AS score,
           CASE WHEN raw >= 3.5 + 1 THEN 'high' ELSE 'medium' END AS severity,
           v.columns,
           printf('median=%.3f MAD=%.3f z_thresh=%.2f', round_even(med * 1000, 0) / 1000,
                  round_even(mad * 1000, 0) / 1000, 3.5) AS notes
    FROM (
        SELECT v.*, m.med, m.mad, abs(v.x - m.med) / m.mad AS raw
        FROM trf_v v JOIN trf_mad_fit m ON v.columns = m.columns
        WHERE m.mad > 0
    ) v
    WHERE raw >= 3.5
),
trf_all AS (SELECT row_index, detector, score, severity, columns, notes FROM trf_iqr UNION ALL SELECT row_index, detector, score, severity, columns, notes FROM trf_mad),
trf_per_row AS (SELECT row_index, max(score) AS s FROM trf_all GROUP BY row_index),
trf_ranked AS (SELECT row_index, row_number() OVER (ORDER BY s DESC NULLS LAST, row_index) AS r FROM trf_per_row),
trf_capped AS (
    SELECT f.* FROM trf_all f JOIN trf_ranked USING (row_index)
    WHERE r <= ceil((SELECT count(*) FROM web_traffic) * (CAST(10 AS DOUBLE) / 100.0))
),
trf_kept AS (
    SELECT * FROM trf_capped
    WHERE columns IN (SELECT columns FROM trf_capped GROUP BY columns HAVING count(*) >= 2)
),
kept AS (SELECT 'account_metrics' AS dataset, row_index, detector, score, severity, columns, notes FROM acc_kept UNION ALL SELECT 'web_traffic', row_index, detector, score, severity, columns, notes FROM trf_kept)
SELECT * FROM kept

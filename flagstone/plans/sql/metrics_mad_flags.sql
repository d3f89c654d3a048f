-- MAD flags (z = 3.5) on account spend and visits.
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
)
SELECT row_index, detector, score, severity, columns, notes FROM mad_flags

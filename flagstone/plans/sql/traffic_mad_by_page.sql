-- MAD flags on sessions fitted per page.
WITH v AS (
    SELECT page_id, row_id AS row_index, 'sessions' AS columns, sessions AS x FROM web_traffic
    WHERE sessions IS NOT NULL AND NOT isnan(sessions)
),
mad_median AS (
    SELECT page_id, columns, quantile_cont(x, 0.5) AS med FROM v GROUP BY page_id, columns
),
mad_fit AS (
    SELECT v.page_id, v.columns, any_value(m.med) AS med, 1.4826 * quantile_cont(abs(v.x - m.med), 0.5) AS mad
    FROM v v JOIN mad_median m ON v.page_id = m.page_id AND v.columns = m.columns GROUP BY v.page_id, v.columns
),
mad_flags AS (
    SELECT v.page_id, v.row_index, 'univariate.MAD' AS detector,
           round_even(raw * 1000, 0) / 1000 AS score,
           CASE WHEN raw >= 3.5 + 1 THEN 'high' ELSE 'medium' END AS severity,
           v.columns,
           printf('median=%.3f MAD=%.3f z_thresh=%.2f', round_even(med * 1000, 0) / 1000,
                  round_even(mad * 1000, 0) / 1000, 3.5) AS notes
    FROM (
        SELECT v.*, m.med, m.mad, abs(v.x - m.med) / m.mad AS raw
        FROM v v JOIN mad_fit m ON v.page_id = m.page_id AND v.columns = m.columns
        WHERE m.mad > 0
    ) v
    WHERE raw >= 3.5
)
SELECT page_id, row_index, detector, score, severity, columns, notes FROM mad_flags

-- MAD flags on usage minutes fitted per account plan.
WITH usage_pos AS (
    SELECT *, row_number() OVER (
        ORDER BY customer_id NULLS FIRST, date NULLS FIRST, ingested_at NULLS FIRST,
                 feature_flag NULLS FIRST, active_minutes NULLS FIRST, sessions NULLS FIRST) AS row_index
    FROM usage_daily
),
joined AS (
    SELECT u.*, lower(trim(a.plan_type)) AS plan FROM usage_pos u JOIN accounts a USING (customer_id)
),
v AS (SELECT plan, row_index, 'active_minutes' AS columns, CAST(active_minutes AS DOUBLE) AS x FROM joined WHERE active_minutes IS NOT NULL),
mad_median AS (
    SELECT plan, columns, quantile_cont(x, 0.5) AS med FROM v GROUP BY plan, columns
),
mad_fit AS (
    SELECT v.plan, v.columns, any_value(m.med) AS med, 1.4826 * quantile_cont(abs(v.x - m.med), 0.5) AS mad
    FROM v v JOIN mad_median m ON v.plan = m.plan AND v.columns = m.columns GROUP BY v.plan, v.columns
),
mad_flags AS (
    SELECT v.plan, v.row_index, 'univariate.MAD' AS detector,
           round_even(raw * 1000, 0) / 1000 AS score,
           CASE WHEN raw >= 3.5 + 1 THEN 'high' ELSE 'medium' END AS severity,
           v.columns,
           printf('median=%.3f MAD=%.3f z_thresh=%.2f', round_even(med * 1000, 0) / 1000,
                  round_even(mad * 1000, 0) / 1000, 3.5) AS notes
    FROM (
        SELECT v.*, m.med, m.mad, abs(v.x - m.med) / m.mad AS raw
        FROM v v JOIN mad_fit m ON v.plan = m.plan AND v.columns = m.columns
        WHERE m.mad > 0
    ) v
    WHERE raw >= 3.5
)
SELECT plan, row_index, detector, score, severity, columns, notes FROM mad_flags

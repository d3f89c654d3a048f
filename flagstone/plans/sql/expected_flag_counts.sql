-- Per account column: fences and flag counts before controls.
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
fit AS (
    SELECT columns, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, quantile_cont(x, 0.5) AS med FROM v GROUP BY columns
),
mad AS (SELECT v.columns, 1.4826 * quantile_cont(abs(v.x - fit.med), 0.5) AS mad FROM v JOIN fit USING (columns) GROUP BY v.columns)
SELECT fit.columns AS "column", q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS "lower", q3 + 1.5 * (q3 - q1) AS "upper",
       med AS median, mad,
       (SELECT count(*) FROM v WHERE v.columns = fit.columns AND q3 > q1 AND (v.x < q1 - 1.5 * (q3 - q1) OR v.x > q3 + 1.5 * (q3 - q1))) AS iqr_count,
       (SELECT count(*) FROM v WHERE v.columns = fit.columns AND mad > 0 AND abs(v.x - med) / mad >= 3.5) AS mad_count
FROM fit JOIN mad USING (columns)

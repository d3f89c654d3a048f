-- Column profile of account spend and visits.
WITH long AS (
    SELECT 'monthly_spend' AS "column", CAST(monthly_spend AS DOUBLE) AS raw FROM account_metrics
    UNION ALL
    SELECT 'visits_30d' AS "column", CAST(visits_30d AS DOUBLE) AS raw FROM account_metrics
),
c AS (SELECT "column", raw, CASE WHEN isnan(raw) THEN NULL ELSE raw END AS x FROM long),
s AS (
    SELECT "column", count(*) AS n, count(*) FILTER (WHERE raw IS NULL) AS n_na,
           count(DISTINCT raw) + CASE WHEN count(*) FILTER (WHERE raw IS NULL) > 0 THEN 1 ELSE 0 END AS n_unique,
           avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS "min", quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS "max"
    FROM c GROUP BY "column"
),
m AS (SELECT c."column", 1.4826 * quantile_cont(abs(c.x - s.median), 0.5) AS mad FROM c JOIN s USING ("column") GROUP BY c."column")
SELECT "column", n, n_na, CASE WHEN n > 0 THEN round_even(100.0 * n_na / n * 1000, 0) / 1000 END AS pct_na, n_unique,
       mean, sd, "min", q1, median, q3, "max",
       CASE WHEN q3 <> q1 THEN q1 - 1.5 * (q3 - q1) END AS iqr_lower, CASE WHEN q3 <> q1 THEN q3 + 1.5 * (q3 - q1) END AS iqr_upper,
       CASE WHEN mad <> 0 THEN median - 3.5 * mad END AS mad_lower, CASE WHEN mad <> 0 THEN median + 3.5 * mad END AS mad_upper
FROM s JOIN m USING ("column")

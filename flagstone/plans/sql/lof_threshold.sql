-- The 0.98 LOF quantile over complete accounts (brute-force neighbours).
WITH pts AS (
    SELECT row_id, monthly_spend AS a, CAST(visits_30d AS DOUBLE) AS b FROM account_metrics
    WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend) AND visits_30d IS NOT NULL
),
pairs AS (
    SELECT p.row_id AS p, o.row_id AS o, sqrt((p.a - o.a) ^ 2 + (p.b - o.b) ^ 2) AS d
    FROM pts p JOIN pts o ON p.row_id <> o.row_id
),
kd AS (
    SELECT p, d AS kdist FROM (SELECT p, d, row_number() OVER (PARTITION BY p ORDER BY d) AS r FROM pairs) WHERE r = 9
),
nb AS (SELECT pairs.* FROM pairs JOIN kd USING (p) WHERE d <= kdist),
lrd AS (
    SELECT nb.p, CASE WHEN avg(greatest(k2.kdist, nb.d)) = 0 THEN 'inf'::DOUBLE ELSE 1 / avg(greatest(k2.kdist, nb.d)) END AS lrd
    FROM nb JOIN kd k2 ON k2.p = nb.o GROUP BY nb.p
),
lof AS (
    SELECT nb.p AS row_index, avg(CASE WHEN isinf(lp.lrd) AND isinf(lo.lrd) THEN 1.0 WHEN isinf(lp.lrd) THEN 0.0
                                       WHEN isinf(lo.lrd) THEN 'inf'::DOUBLE ELSE lo.lrd / lp.lrd END) AS lof
    FROM nb JOIN lrd lp ON lp.p = nb.p JOIN lrd lo ON lo.p = nb.o GROUP BY nb.p
),
thr AS (SELECT quantile_cont(lof, 0.98) AS t, count(*) AS n FROM lof)
SELECT t AS threshold, 0.98 AS quantile, n AS n_points FROM thr

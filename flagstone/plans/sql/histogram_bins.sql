-- Thirty equal-width bins per account numeric column.
WITH long AS (
    SELECT 'monthly_spend' AS "column", monthly_spend AS x FROM account_metrics WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend)
    UNION ALL
    SELECT 'visits_30d', CAST(visits_30d AS DOUBLE) FROM account_metrics WHERE visits_30d IS NOT NULL
),
r AS (SELECT "column", min(x) AS lo, max(x) AS hi FROM long GROUP BY "column"),
b AS (
    SELECT l."column", lo, hi,
           CAST(CASE WHEN hi = lo THEN 1 ELSE least(floor((x - lo) / ((hi - lo) / 30.0)) + 1, 30) END AS INTEGER) AS bin
    FROM long l JOIN r USING ("column")
)
SELECT "column", bin, lo + (bin - 1) * ((hi - lo) / 30.0) AS bin_lower, lo + bin * ((hi - lo) / 30.0) AS bin_upper, count(*) AS "count"
FROM b GROUP BY "column", bin, lo, hi

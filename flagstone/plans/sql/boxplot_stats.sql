-- Quartiles and whisker ends per account numeric column.
WITH long AS (
    SELECT 'monthly_spend' AS "column", monthly_spend AS x FROM account_metrics WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend)
    UNION ALL
    SELECT 'visits_30d', CAST(visits_30d AS DOUBLE) FROM account_metrics WHERE visits_30d IS NOT NULL
),
q AS (SELECT "column", quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3 FROM long GROUP BY "column"),
w AS (
    SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low, max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
    FROM long JOIN q USING ("column") GROUP BY ALL
)
SELECT w."column", q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM long l WHERE l."column" = w."column" AND (l.x < whisker_low OR l.x > whisker_high)) AS n_outside
FROM w

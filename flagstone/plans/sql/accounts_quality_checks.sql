-- Null share and uniqueness of every accounts column.
WITH s AS (
    SELECT 'customer_id' AS "column", count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'customer_name' AS "column", count(*) AS n, count(*) FILTER (WHERE customer_name IS NULL) AS n_null, count(DISTINCT customer_name) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'signup_date' AS "column", count(*) AS n, count(*) FILTER (WHERE signup_date IS NULL) AS n_null, count(DISTINCT signup_date) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'country' AS "column", count(*) AS n, count(*) FILTER (WHERE country IS NULL) AS n_null, count(DISTINCT country) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'segment' AS "column", count(*) AS n, count(*) FILTER (WHERE segment IS NULL) AS n_null, count(DISTINCT segment) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'plan_type' AS "column", count(*) AS n, count(*) FILTER (WHERE plan_type IS NULL) AS n_null, count(DISTINCT plan_type) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'is_trial' AS "column", count(*) AS n, count(*) FILTER (WHERE is_trial IS NULL) AS n_null, count(DISTINCT is_trial) AS n_distinct FROM accounts
    UNION ALL
    SELECT 'is_active' AS "column", count(*) AS n, count(*) FILTER (WHERE is_active IS NULL) AS n_null, count(DISTINCT is_active) AS n_distinct FROM accounts
)
SELECT "column", n, n_null, round_even(100.0 * n_null / n * 1000, 0) / 1000 AS pct_null, n_distinct,
       n_null = 0 AND n_distinct = n AS is_unique
FROM s

-- Null share and uniqueness of every signups column.
WITH s AS (
    SELECT 'customer_id' AS "column", count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS n_null, count(DISTINCT customer_id) AS n_distinct FROM signups
    UNION ALL
    SELECT 'signup_date' AS "column", count(*) AS n, count(*) FILTER (WHERE signup_date IS NULL) AS n_null, count(DISTINCT signup_date) AS n_distinct FROM signups
    UNION ALL
    SELECT 'persona' AS "column", count(*) AS n, count(*) FILTER (WHERE persona IS NULL) AS n_null, count(DISTINCT persona) AS n_distinct FROM signups
    UNION ALL
    SELECT 'channel' AS "column", count(*) AS n, count(*) FILTER (WHERE channel IS NULL) AS n_null, count(DISTINCT channel) AS n_distinct FROM signups
    UNION ALL
    SELECT 'source_campaign_id' AS "column", count(*) AS n, count(*) FILTER (WHERE source_campaign_id IS NULL) AS n_null, count(DISTINCT source_campaign_id) AS n_distinct FROM signups
    UNION ALL
    SELECT 'plan_type' AS "column", count(*) AS n, count(*) FILTER (WHERE plan_type IS NULL) AS n_null, count(DISTINCT plan_type) AS n_distinct FROM signups
    UNION ALL
    SELECT 'is_trial' AS "column", count(*) AS n, count(*) FILTER (WHERE is_trial IS NULL) AS n_null, count(DISTINCT is_trial) AS n_distinct FROM signups
    UNION ALL
    SELECT 'converted_to_paid' AS "column", count(*) AS n, count(*) FILTER (WHERE converted_to_paid IS NULL) AS n_null, count(DISTINCT converted_to_paid) AS n_distinct FROM signups
)
SELECT "column", n, n_null, round_even(100.0 * n_null / n * 1000, 0) / 1000 AS pct_null, n_distinct,
       n_null = 0 AND n_distinct = n AS is_unique
FROM s

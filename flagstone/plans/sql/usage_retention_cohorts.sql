WITH a AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort FROM accounts),
last AS (SELECT date_trunc('month', max(date))::DATE AS month FROM usage_daily),
grid AS (
  SELECT cohort, count(*) AS accounts, unnest(range(cohort, (SELECT month FROM last) + INTERVAL 1 DAY, INTERVAL 1 MONTH))::DATE AS month
  FROM a GROUP BY cohort
),
active AS (SELECT DISTINCT customer_id, date_trunc('month', date)::DATE AS month FROM usage_daily WHERE active_minutes > 0),
counted AS (SELECT cohort, month, count(*) AS n FROM active JOIN a USING (customer_id) GROUP BY ALL)
SELECT cohort, datediff('month', cohort, month)::INT AS months_since, accounts, coalesce(n, 0) AS active_accounts, coalesce(n, 0) / accounts AS retention
FROM grid LEFT JOIN counted USING (cohort, month)

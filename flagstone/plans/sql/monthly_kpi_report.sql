WITH months AS (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
a AS (SELECT DISTINCT * REPLACE (coalesce(nullif(lower(trim(segment)), ''), 'unknown') AS segment) FROM accounts),
f AS (
  SELECT date_trunc('month', signup_date)::DATE AS month, segment, 'signup' AS kind, customer_id AS id, 0.0 AS value FROM a
  UNION ALL
  SELECT DISTINCT date_trunc('month', date)::DATE, coalesce(segment, 'unknown'), 'active', u.customer_id, 0.0
  FROM usage_daily u LEFT JOIN a USING (customer_id) WHERE active_minutes > 0
  UNION ALL
  SELECT date_trunc('month', stage_date)::DATE, coalesce(segment, 'unknown'), 'won', lead_id, amount
  FROM (SELECT DISTINCT * FROM funnel_stages WHERE stage = 'won') LEFT JOIN a USING (customer_id)
  UNION ALL
  SELECT date_trunc('month', survey_date)::DATE, coalesce(segment, 'unknown'), 'answer', response_id, CASE WHEN score >= 9 THEN 100 WHEN score <= 6 THEN -100 ELSE 0 END
  FROM (SELECT DISTINCT * FROM nps_responses WHERE score BETWEEN 0 AND 10) LEFT JOIN a USING (customer_id)
),
scoped AS (SELECT * FROM f UNION ALL SELECT * REPLACE ('all' AS segment) FROM f),
grid AS (SELECT month, segment FROM months, (SELECT segment FROM a UNION SELECT 'unknown' UNION SELECT 'all'))
SELECT month, segment, count(*) FILTER (kind = 'signup') AS signups, count(*) FILTER (kind = 'active') AS active_accounts,
  count(DISTINCT id) FILTER (kind = 'won') AS wins, coalesce(sum(value) FILTER (kind = 'won'), 0)::DOUBLE AS revenue,
  count(*) FILTER (kind = 'answer') AS responses, avg(value) FILTER (kind = 'answer') AS nps
FROM grid LEFT JOIN scoped USING (month, segment) GROUP BY month, segment

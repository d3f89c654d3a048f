WITH u AS (SELECT DISTINCT * FROM usage_daily WHERE date <= DATE '2024-12-31'),
used AS (
  SELECT customer_id, max(date) FILTER (active_minutes > 0) AS last_active,
    sum(sessions) FILTER (date >= DATE '2024-12-02' AND sessions >= 0) AS visits,
    sum(active_minutes) FILTER (date >= DATE '2024-12-02' AND active_minutes >= 0) AS minutes,
    count(DISTINCT date) FILTER (date >= DATE '2024-12-02' AND active_minutes > 0) AS days
  FROM u GROUP BY customer_id
),
survey AS (
  SELECT customer_id, score FROM nps_responses WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY survey_date DESC, response_id DESC) = 1
),
won AS (SELECT customer_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM funnel_stages WHERE is_won) GROUP BY customer_id)
SELECT a.customer_id, lower(trim(plan_type)) AS plan_type, last_active, coalesce(visits, 0)::BIGINT AS visits_30d,
  coalesce(minutes, 0)::BIGINT AS minutes_30d, coalesce(days, 0) AS active_days_30d, score AS nps_score, coalesce(amount, 0) AS won_amount
FROM accounts a LEFT JOIN used USING (customer_id) LEFT JOIN survey USING (customer_id) LEFT JOIN won USING (customer_id)

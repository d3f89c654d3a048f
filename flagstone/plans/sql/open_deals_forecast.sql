WITH ends AS (SELECT last_day(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE) AS month_end),
f AS (SELECT DISTINCT * FROM funnel_stages),
standing AS (
  SELECT month_end, lead_id, min(customer_id) AS customer_id, bool_or(stage IN ('won', 'lost')) AS closed,
    count(*) FILTER (stage = 'won') AS won_rows, sum(amount) FILTER (stage = 'won') AS won_amount
  FROM ends JOIN f ON stage_date <= month_end GROUP BY month_end, lead_id
),
brought AS (SELECT lead_id, sum(amount) AS brought FROM f WHERE stage = 'won' GROUP BY lead_id),
grouped AS (
  SELECT month_end, coalesce(nullif(lower(trim(plan_type)), ''), 'unknown') AS plan_type, coalesce(nullif(lower(trim(segment)), ''), 'unknown') AS segment,
    count(*) FILTER (NOT closed) AS open_deals, avg((won_rows > 0)::INT) FILTER (closed) AS win_rate,
    sum(won_amount) / nullif(sum(won_rows), 0) AS deal_size, coalesce(sum(brought) FILTER (NOT closed), 0) AS actual
  FROM standing LEFT JOIN accounts USING (customer_id) LEFT JOIN brought USING (lead_id) GROUP BY 1, 2, 3
)
SELECT month_end, plan_type, segment, open_deals, win_rate, deal_size,
  CASE WHEN win_rate = 0 THEN 0 ELSE open_deals * win_rate * deal_size END AS forecast, actual
FROM grouped WHERE open_deals > 0

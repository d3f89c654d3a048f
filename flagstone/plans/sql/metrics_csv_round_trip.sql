-- The account_metrics rows that a CSV round trip returns: all of them, unchanged.
SELECT row_id, customer_id, monthly_spend, visits_30d, plan_type, region, signup_date
FROM account_metrics

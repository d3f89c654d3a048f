-- usage_daily rows with their partition month.
SELECT customer_id, date, active_minutes, sessions, feature_flag, ingested_at, CAST(date_trunc('month', date) AS DATE) AS month FROM usage_daily

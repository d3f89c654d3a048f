-- Days since each account's first usage date.
SELECT customer_id, date, ingested_at, CAST(date - min(date) OVER (PARTITION BY customer_id) AS INTEGER) AS days_since_first FROM usage_daily

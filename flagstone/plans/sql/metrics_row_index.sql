-- Dense positions of accounts by customer_id, signup_date, row_id.
SELECT row_number() OVER (ORDER BY customer_id, signup_date, row_id) AS row_index, row_id, customer_id FROM account_metrics

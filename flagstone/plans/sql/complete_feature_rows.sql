-- Accounts with spend and visits present, as feature arrays.
SELECT row_id, [monthly_spend, CAST(visits_30d AS DOUBLE)] AS features FROM account_metrics
WHERE monthly_spend IS NOT NULL AND NOT isnan(monthly_spend) AND visits_30d IS NOT NULL

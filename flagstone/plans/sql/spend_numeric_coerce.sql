-- Account spend and visits as doubles with NaN as null.
SELECT row_id, CASE WHEN isnan(monthly_spend) THEN NULL ELSE monthly_spend END AS monthly_spend, CAST(visits_30d AS DOUBLE) AS visits_30d FROM account_metrics

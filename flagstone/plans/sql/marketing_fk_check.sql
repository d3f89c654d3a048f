-- Row counts, null keys and orphans of the marketing foreign keys.
SELECT 'funnel_stages' AS child_table, 'customer_id' AS child_column, 'accounts' AS parent_table, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts)) AS orphans
FROM funnel_stages
UNION ALL
SELECT 'usage_daily', 'customer_id', 'accounts', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts))
FROM usage_daily
UNION ALL
SELECT 'nps_responses', 'customer_id', 'accounts', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM accounts))
FROM nps_responses
UNION ALL
SELECT 'funnel_stages', 'campaign_id', 'campaigns', count(*), count(*) FILTER (WHERE campaign_id IS NULL),
       count(*) FILTER (WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM campaigns))
FROM funnel_stages

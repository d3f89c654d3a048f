WITH f AS (SELECT DISTINCT * FROM funnel_stages),
touched AS (
  SELECT lead_id, campaign_id FROM f WHERE campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY lead_id ORDER BY stage_date DESC, campaign_id DESC) = 1
),
staged AS (
  SELECT f.*, coalesce(c.channel, 'organic') AS channel
  FROM f LEFT JOIN touched t USING (lead_id) LEFT JOIN campaigns c ON c.campaign_id = t.campaign_id
),
got AS (
  SELECT channel,
    count(DISTINCT lead_id) FILTER (stage = 'lead') AS leads, count(DISTINCT lead_id) FILTER (stage = 'mql') AS mqls,
    count(DISTINCT lead_id) FILTER (stage = 'sql') AS sqls, count(DISTINCT lead_id) FILTER (stage = 'opportunity') AS opportunities,
    count(DISTINCT lead_id) FILTER (stage = 'won') AS wins, sum(amount) FILTER (stage = 'won') AS revenue
  FROM staged GROUP BY channel
),
put_in AS (
  SELECT channel, sum(spend) AS spend, sum(impressions) AS impressions, sum(clicks) AS clicks FROM campaigns GROUP BY channel
  UNION ALL SELECT 'organic', 0, 0, 0
)
SELECT channel, spend, impressions::BIGINT AS impressions, clicks::BIGINT AS clicks,
  coalesce(leads, 0) AS leads, coalesce(mqls, 0) AS mqls, coalesce(sqls, 0) AS sqls, coalesce(opportunities, 0) AS opportunities,
  coalesce(wins, 0) AS wins, coalesce(revenue, 0) AS revenue,
  spend / nullif(coalesce(wins, 0), 0) AS cost_per_win, (coalesce(revenue, 0) - spend) / nullif(spend, 0) AS roi
FROM put_in LEFT JOIN got USING (channel)

-- Covers sold per day, each policy once.
SELECT CAST(bought_at AS DATE) AS sale_day, count(*) AS policy_count,
       CAST(coalesce(sum(charged_cents), 0) AS BIGINT) AS premium_cents,
       premium_cents / 500 AS partner_share_usd
FROM (SELECT DISTINCT * FROM ride_policies)
GROUP BY 1

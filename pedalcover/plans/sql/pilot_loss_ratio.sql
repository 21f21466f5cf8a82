-- Policies and their claims per month of sale.
WITH sales AS (
    SELECT DISTINCT *, CAST(date_trunc('month', bought_at) AS DATE) AS sale_month FROM ride_policies
), losses AS (
    SELECT sale_month, count(claim_id) AS claim_count,
           count(*) FILTER (claim_status = 'paid') AS paid_claims,
           CAST(coalesce(sum(payout_cents) FILTER (claim_status = 'paid'), 0) AS BIGINT) AS paid_cents
    FROM sales LEFT JOIN ride_claims USING (policy_id)
    GROUP BY sale_month
)
SELECT *, paid_claims / policy_count AS claim_frequency,
       paid_cents / nullif(premium_cents, 0) AS loss_ratio
FROM (SELECT sale_month, count(*) AS policy_count,
             CAST(coalesce(sum(charged_cents), 0) AS BIGINT) AS premium_cents
      FROM sales GROUP BY sale_month)
JOIN losses USING (sale_month)

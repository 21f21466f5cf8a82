-- Paid claims of insured rides per 25-cent band of the model's premium.
WITH insured AS (
    SELECT ride_id, max(premium_usd) AS premium
    FROM priced_trips
    WHERE ride_id IN (SELECT ride_id FROM ride_policies)
    GROUP BY ride_id
), losses AS (
    SELECT ride_id, coalesce(sum(payout_cents), 0) / 100 AS paid
    FROM ride_claims JOIN (SELECT DISTINCT * FROM ride_policies) USING (policy_id)
    WHERE claim_status = 'paid'
    GROUP BY ride_id
), pending AS (
    SELECT ride_id, count(*) AS unsettled
    FROM ride_claims JOIN (SELECT DISTINCT * FROM ride_policies) USING (policy_id)
    WHERE claim_status = 'open'
    GROUP BY ride_id
)
SELECT floor(premium * 4) / 4 AS band_from_usd, count(*) AS insured_rides,
       count(paid) AS rides_with_paid_claim, CAST(coalesce(sum(unsettled), 0) AS BIGINT) AS open_claims,
       sum(premium) AS model_premium_usd,
       coalesce(sum(paid), 0) AS paid_usd, count(paid) / count(*) AS claim_frequency,
       paid_usd / model_premium_usd AS loss_ratio
FROM insured LEFT JOIN losses USING (ride_id) LEFT JOIN pending USING (ride_id)
GROUP BY 1

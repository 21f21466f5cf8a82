-- The business case as assumed, and with the pilot's opt-in rates, premium and loss per insured trip.
SELECT 'assumed' AS basis, 0.3e0 AS casual_opt_in, 0.1e0 AS member_opt_in, avg_premium, loss_per_trip,
       CAST(NULL AS BIGINT) AS open_claims, insured_trips, written_premium, claims_cost, net, loss_ratio, margin
FROM portfolio_economics
UNION ALL
SELECT 'observed', casual_opt_in, member_opt_in, insured_premium, loss,
       (SELECT count(*) FROM ride_claims JOIN (SELECT DISTINCT * FROM ride_policies) USING (policy_id)
        WHERE claim_status = 'open' AND ride_id IN (SELECT ride_id FROM priced_trips)),
       (casual_opt_in * casual + member_opt_in * members) * 12 / nullif(months, 0) AS insured,
       insured * insured_premium AS premium, insured * loss AS losses,
       0.7 * premium - losses - 200000 AS result, losses / nullif(premium, 0), result / nullif(premium, 0)
FROM portfolio_economics, (
    SELECT avg(CAST(paid IS NOT NULL AS INT)) FILTER (member_casual = 'casual') AS casual_opt_in,
           avg(CAST(paid IS NOT NULL AS INT)) FILTER (member_casual = 'member') AS member_opt_in,
           count(*) FILTER (member_casual = 'casual') AS casual,
           count(*) FILTER (member_casual = 'member') AS members,
           avg(premium_usd) FILTER (paid IS NOT NULL) AS insured_premium,
           avg(paid / copies) AS loss
    FROM (SELECT *, count(*) OVER (PARTITION BY ride_id) AS copies FROM priced_trips)
    LEFT JOIN (
        SELECT ride_id, coalesce(sum(payout_cents) FILTER (claim_status = 'paid'), 0) / 100 AS paid
        FROM (SELECT DISTINCT * FROM ride_policies) LEFT JOIN ride_claims USING (policy_id)
        GROUP BY ride_id
    ) USING (ride_id)
)

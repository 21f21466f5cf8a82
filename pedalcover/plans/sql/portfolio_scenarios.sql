-- The 81 stress scenarios.
SELECT casual_opt_in_pct, member_opt_in_pct, claim_rate_pct, payout_usd, insured_trips,
       written_premium, claims_cost, net, loss_ratio, combined_ratio, margin
FROM business_cases

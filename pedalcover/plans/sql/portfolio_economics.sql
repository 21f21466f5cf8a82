-- The business case under the default assumptions.
SELECT * EXCLUDE (casual, members, casual_opt_in_pct, member_opt_in_pct, claim_rate_pct, payout_usd)
FROM business_cases
WHERE casual_opt_in_pct = 30 AND member_opt_in_pct = 10 AND claim_rate_pct = 50 AND payout_usd = 5000

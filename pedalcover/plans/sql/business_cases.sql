-- The business case for each combination of the stressed assumptions.
SELECT *,
       casual / nullif(total_trips, 0) AS casual_share,
       6700 * 0.1e0 * claim_rate_pct / 100 AS claim_count,
       claim_count * payout_usd / nullif(total_trips, 0) AS loss_per_trip,
       loss_per_trip / avg_premium AS implied_loss_ratio,
       (casual_opt_in_pct * casual + member_opt_in_pct * members) / 100 * 12 / nullif(months, 0)
           AS insured_trips,
       insured_trips * avg_premium AS written_premium,
       insured_trips * loss_per_trip AS claims_cost,
       0.1 * written_premium + 200000 AS expenses,
       0.2 * written_premium AS partner_share,
       written_premium - claims_cost - expenses - partner_share AS net,
       claims_cost / nullif(written_premium, 0) AS loss_ratio,
       (claims_cost + expenses) / nullif(written_premium, 0) AS combined_ratio,
       net / nullif(written_premium, 0) AS margin
FROM (SELECT count(*) AS total_trips, (SELECT count(DISTINCT source_file) FROM trips) AS months,
             avg(premium_usd) AS avg_premium, count(*) FILTER (member_casual = 'casual') AS casual,
             count(*) FILTER (member_casual = 'member') AS members
      FROM priced_trips),
     unnest([15, 30, 45]) a(casual_opt_in_pct),
     unnest([5, 10, 15]) b(member_opt_in_pct),
     unnest([25, 50, 75]) c(claim_rate_pct),
     unnest([2500, 5000, 7500]) d(payout_usd)

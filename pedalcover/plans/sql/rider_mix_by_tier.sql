-- Rides and premiums per tier and rider type.
SELECT tier, member_casual, count(*) AS trip_count, avg(premium_usd) AS avg_premium,
       count(*) / sum(count(*)) OVER (PARTITION BY member_casual) AS share_of_type,
       count(*) / sum(count(*)) OVER (PARTITION BY tier) AS share_of_tier
FROM priced_trips
GROUP BY tier, member_casual

-- The premiums, with quartiles at the nearest rank.
SELECT count(premium_usd) AS trip_count, count(*) - count(premium_usd) AS null_count,
       avg(premium_usd) AS mean_premium, stddev_samp(premium_usd) AS std_premium,
       min(premium_usd) AS min_premium,
       list_sort(list(premium_usd))[CAST(floor((count(*) - 1) * 0.25 + 1.5) AS BIGINT)] AS p25,
       list_sort(list(premium_usd))[CAST(floor((count(*) - 1) * 0.5 + 1.5) AS BIGINT)] AS p50,
       list_sort(list(premium_usd))[CAST(floor((count(*) - 1) * 0.75 + 1.5) AS BIGINT)] AS p75,
       max(premium_usd) AS max_premium
FROM priced_trips

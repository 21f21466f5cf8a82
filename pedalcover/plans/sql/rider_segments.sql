-- Trips, share and median duration per rider type.
SELECT member_casual, count(*) AS trip_count, count(*) / sum(count(*)) OVER () AS share,
       median(duration_min) AS median_min,
       (SELECT median(duration_min) FROM explore_trips) AS overall_median_min
FROM explore_trips
GROUP BY member_casual

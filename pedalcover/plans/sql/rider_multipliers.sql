-- Median duration per rider type over the overall median.
SELECT member_casual, count(*) AS trip_count, median(duration_min) AS median_min,
       (SELECT median(duration_min) FROM station_trips) AS overall_median_min,
       median(duration_min) / nullif((SELECT median(duration_min) FROM station_trips), 0)
           AS rider_multiplier
FROM station_trips
GROUP BY member_casual

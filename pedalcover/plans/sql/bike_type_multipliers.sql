-- Median duration per rider and bike type over the overall median.
SELECT member_casual, rideable_type, count(*) AS trip_count, median(duration_min) AS median_min,
       median(duration_min) / nullif((SELECT median(duration_min) FROM station_trips), 0)
           AS segment_multiplier
FROM station_trips
GROUP BY member_casual, rideable_type

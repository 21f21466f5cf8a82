-- Volume, casual rate, position and marker size per start name.
SELECT *, 3 + 12 * trip_count / nullif(max(trip_count) OVER (), 0) AS marker_radius
FROM (
    SELECT start_station_name, count(ride_id) AS trip_count, avg(is_casual) AS casual_rate,
           median(start_lat) AS latitude, median(start_lng) AS longitude
    FROM explore_trips
    GROUP BY start_station_name
)
WHERE start_station_name IS NOT NULL AND casual_rate IS NOT NULL

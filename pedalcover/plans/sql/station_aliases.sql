-- Each start ID with its name and position, and the ID that survives for that name.
SELECT start_station_id, name, latitude, longitude,
       min(start_station_id) OVER (PARTITION BY name) AS station_id,
       station_id <> start_station_id AS is_dropped, trip_count, name_variants
FROM (
    SELECT start_station_id,
           first(start_station_name ORDER BY ride_id NULLS LAST, start_station_name NULLS LAST) AS name,
           median(start_lat) AS latitude, median(start_lng) AS longitude,
           count(*) AS trip_count, count(DISTINCT start_station_name) AS name_variants
    FROM parsed_trips
    WHERE has_start
    GROUP BY start_station_id
)

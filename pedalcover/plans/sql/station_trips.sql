-- The trips that get a premium.
SELECT *
FROM parsed_trips
WHERE has_start AND start_station_id IN (SELECT station_id FROM build_stations)

-- Every trip's quote.
SELECT ride_id, start_station_id, started_at, 'priced' AS outcome, premium_usd FROM priced_trips
UNION ALL
SELECT ride_id, start_station_id, started_at, if(has_start, 'unknown_station', 'no_start'), NULL
FROM parsed_trips
WHERE NOT has_start OR start_station_id NOT IN (SELECT station_id FROM build_stations)

-- Departures per start ID and day.
SELECT start_station_id, CAST(started_at AS DATE) AS ride_day, count(*) AS departures,
       count(*) FILTER (member_casual = 'casual') AS casual_departures,
       count(*) FILTER (hour_of_day BETWEEN 7 AND 9 OR hour_of_day BETWEEN 17 AND 19) AS rush_departures
FROM parsed_trips
WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY 1, 2

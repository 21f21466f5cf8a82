-- The proximity label of each priced trip.
SELECT ride_id, start_station_id, started_at, crashes_near, accident_proximal FROM labelled_trips

-- Each clean crash with the stations near it.
SELECT station_id, collision_id, distance_m, is_bike_narrow, cyclist_casualties,
       coalesce(persons_injured, 0) AS persons_injured
FROM nearby_crashes
WHERE NOT amended AND year(crash_dt) = 2025

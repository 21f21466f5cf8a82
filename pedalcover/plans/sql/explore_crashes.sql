-- The year's crashes, those with an unreadable time included.
SELECT collision_id, crash_date, crash_time, borough, latitude, longitude,
       persons_injured, persons_killed, cyclists_injured, cyclists_killed,
       vehicle_type_1, vehicle_type_2, contributing_factor_1,
       has_bike_vehicle, is_bike_crash, crash_day, hour_of_day,
       CAST(isodow(crash_day) AS INT) AS day_of_week
FROM flagged_crashes
WHERE NOT amended AND in_box AND year(crash_day) = 2025

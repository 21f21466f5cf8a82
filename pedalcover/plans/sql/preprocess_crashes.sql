-- The clean crashes.
SELECT collision_id, crash_date, crash_time, borough, latitude, longitude,
       persons_injured, persons_killed, cyclists_injured, cyclists_killed,
       vehicle_type_1, vehicle_type_2, contributing_factor_1,
       has_bike_vehicle, crash_dt, is_bike_crash
FROM model_crashes

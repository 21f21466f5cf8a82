-- The crashes with each collision's newest amendment applied.
SELECT collision_id, crash_date, crash_time, borough, latitude, longitude,
       persons_injured, persons_killed, cyclists_injured, cyclists_killed,
       vehicle_type_1, vehicle_type_2, contributing_factor_1, amendment_id
FROM crash_amendments
QUALIFY row_number() OVER (PARTITION BY collision_id ORDER BY amendment_id DESC) = 1
    AND withdrawn IS NOT TRUE
UNION ALL
SELECT *, NULL FROM crashes WHERE collision_id NOT IN (SELECT collision_id FROM crash_amendments)

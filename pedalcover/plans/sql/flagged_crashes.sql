-- Every crash, as reported and as amended, with its time, bicycle tests and position.
SELECT * EXCLUDE (minutes),
       crash_day + to_minutes(minutes) AS crash_dt,
       CAST(minutes // 60 AS INT) AS hour_of_day,
       has_bike_vehicle
           OR regexp_matches(upper(coalesce(vehicle_type_1, '')), 'BIKE|BICYCLE|CYCLIST')
           AS is_bike_narrow,
       has_bike_vehicle
           OR regexp_matches(upper(concat_ws(' ', vehicle_type_1, vehicle_type_2)),
                             'BIKE|BICYCLE|CYCLIST|E-BIK')
           OR coalesce(cyclists_injured, 0) > 0
           OR coalesce(cyclists_killed, 0) > 0 AS is_bike_crash,
       coalesce(cyclists_injured, 0) + coalesce(cyclists_killed, 0) AS cyclist_casualties,
       coalesce(latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.6, false) AS in_box,
       CASE WHEN in_box THEN 6378137 * radians(longitude) END AS x,
       CASE WHEN in_box THEN 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) END AS y
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(crash_date, '\d\d/\d\d/\d{4}')
                THEN CAST(try_strptime(crash_date, '%m/%d/%Y') AS DATE) END AS crash_day,
           CASE WHEN crash_time IS NULL THEN 0
                WHEN regexp_full_match(crash_time, '([01]?\d|2[0-3]):[0-5]\d')
                THEN 60 * try_cast(split_part(crash_time, ':', 1) AS INT)
                     + try_cast(split_part(crash_time, ':', 2) AS INT) END AS minutes,
           EXISTS (SELECT 1 FROM crash_vehicles v
                   WHERE v.collision_id = c.collision_id
                     AND regexp_matches(lower(v.vehicle_type), 'bicycle|bike')) AS has_bike_vehicle
    FROM (SELECT *, false AS amended FROM crashes
          UNION ALL
          SELECT * EXCLUDE (amendment_id), true FROM merge_crash_amendments) c
)

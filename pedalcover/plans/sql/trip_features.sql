-- Times, duration and the features known at ride start.
SELECT ride_id, started_at, ended_at, duration_min, hour_of_day, day_of_week, month,
       CAST(hour_of_day BETWEEN 7 AND 9 OR hour_of_day BETWEEN 17 AND 19 AS INT) AS is_rush_hour,
       CAST(member_casual = 'casual' AS INT) AS user_type_encoded
FROM parsed_trips

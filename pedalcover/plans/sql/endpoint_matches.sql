-- Each end of a trip with the bicycle crashes within 250 metres and 30 minutes of it.
SELECT e.ride_id, e.journey, e.is_start, c.collision_id, c.crash_dt
FROM (SELECT ride_id, (started_at, start_lat, start_lng, ended_at, end_lat, end_lng) AS journey,
             unnest([true, false]) AS is_start, unnest([started_at, ended_at]) AS passed_at,
             unnest([start_lat, end_lat]) AS lat, unnest([start_lng, end_lng]) AS lng
      FROM parsed_trips) e
JOIN model_crashes c
  ON c.crash_dt >= passed_at - INTERVAL 30 MINUTE AND c.crash_dt <= passed_at + INTERVAL 30 MINUTE
WHERE c.is_bike_crash
  AND CASE WHEN isfinite(lat + lng) THEN 2 * 6371000 * asin(sqrt(least(1, greatest(0,
          pow(sin(radians(c.latitude - lat) / 2), 2)
          + cos(radians(lat)) * cos(radians(c.latitude))
            * pow(sin(radians(c.longitude - lng) / 2), 2))))) END <= 250
